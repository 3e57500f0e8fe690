"""Jobs and reports.  Each module has pure DataFrame functions and ``run_*`` entry points that
take a session and the folder holding the tables."""
