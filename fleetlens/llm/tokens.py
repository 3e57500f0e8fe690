"""Token files: the ids of all documents one after another, with document boundaries as Elias-Fano sequences.

A folder of token files holds

* ``ids/<name>.bin``: little-endian token ids of consecutive documents, each document closed by the end id;
* ``ids/<name>.index``: where each document ends, and its id, as two Elias-Fano sequences;
* ``parts``: a Parquet table with a row per file.  It is written last, so files of failed attempts are never read.

Files hold ascending ranges of document ids, so the files in order are one id array over the whole corpus.  Paths may
be local or any URI that pyarrow opens.
"""

from __future__ import annotations

import functools
import os
import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import elias_fano
from fleetlens.session import checkpoint_root, table_path

END_ID = 0
#: Characters of known words after which a task forgets them and starts anew.
KNOWN_CHARS = 20_000_000
#: Ids that a reading task holds at a time, unless one document has more.
IDS_AT_ONCE = 1_000_000
#: A blank between two characters that are no white space always starts a new piece in byte-level BPE.
BLANK = re.compile(r" (?=[^\s᠎])(?<=[^\s᠎] )")
PARTS = "part long, name string, documents long, nulls long, least long, n_ids long, width int"


class Encoder:
    """Token ids of whole texts as little-endian bytes, ``width`` bytes an id.

    Byte-level BPE without a normalizer treats the pieces between blanks alone, so each distinct piece is given to the
    tokenizer once; any other tokenizer gets whole texts.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        splitter = self.tokenizer.pre_tokenizer
        self.by_piece = (
            self.tokenizer.normalizer is None and type(splitter).__name__ == "ByteLevel"
            and not splitter.add_prefix_space and splitter.use_regex
        )
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, f"<u{self.width}").tobytes() for e in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            return self._ids(texts)
        if self.known_chars > KNOWN_CHARS:
            self.known, self.known_chars = {}, 0
        cut = [text.split(" ") for text in texts]
        # pieces with white space at an end, or none at all, are never known
        new = [p for p in set().union(*cut) if p not in self.known]
        odd = {p for p in new if not p or p[0].isspace() or p[-1].isspace()}
        if odd:
            cut = [pieces if odd.isdisjoint(pieces) else BLANK.split(text) for text, pieces in zip(texts, cut)]
            new = [p for p in set().union(*(pieces[1:] for pieces in cut)) if p not in self.known]
        heads = self._ids([pieces[0] for pieces in cut])
        self.known.update(zip(new, self._ids([" " + piece for piece in new])))
        self.known_chars += sum(map(len, new))
        return [head + b"".join(map(self.known.__getitem__, pieces[1:])) for head, pieces in zip(heads, cut)]


@functools.cache
def encoder_of(tokenizer_file: str) -> Encoder:
    """One encoder for all tasks of a worker process, so that it knows the words of earlier tasks."""
    return Encoder(tokenizer_file)


def _write_part(tokenizer_file: str, folder: str, end_id: int):
    def write(batches):
        encoder, store, ends, keys = None, None, [], []
        name, written = uuid.uuid4().hex, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if encoder is None:
                encoder = encoder_of(tokenizer_file)
                end = np.array([end_id], f"<u{encoder.width}").tobytes()
                files, root = fs.FileSystem.from_uri(folder)
                files.create_dir(f"{root}/ids", recursive=True)
                store = files.open_output_stream(f"{root}/ids/{name}.bin")
            for first in range(0, batch.num_rows, 200):
                some = batch.slice(first, 200)
                for key, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    store.write(ids + end)
                    written += len(ids) // encoder.width + 1
                    ends.append(written)
                    keys.append(key)
        if store is None:
            return
        store.close()
        nulls = keys.count(None)
        ids = np.array(keys[nulls:], np.int64)
        least = int(ids[0]) if len(ids) else 0
        with files.open_output_stream(f"{root}/ids/{name}.index") as index:
            index.write(elias_fano.encode(np.array(ends, np.uint64)))
            # differences wrap around, so ids may lie anywhere in the 64-bit range
            index.write(elias_fano.encode(ids.view(np.uint64) - np.array(least).view(np.uint64)))
        row = [TaskContext.get().partitionId(), name, len(ends), nulls, least, written, encoder.width]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], [c.split()[0] for c in PARTS.split(", ")])

    return write


def write_tokens(df: DataFrame, id_col: str, text_col: str, tokenizer_file: str, folder: str, end_id: int = END_ID) -> None:
    """Tokenize every whole text of ``df`` into token files in the new folder ``folder``.

    Documents are in ascending order of their id (an integer; NULL first), rows with one id in the order of their
    texts.  NULL texts are empty and consist of the end id alone; rows that repeat are documents of their own; an empty
    table gives a folder without files; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = df.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    ordered = docs.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"), "text")
    ordered.mapInArrow(_write_part(tokenizer_file, folder, end_id), PARTS).write.parquet(f"{folder}/parts")


def _documents(folder: str, part: dict, start: int):
    """Documents of one file: id, place of the first token id in the corpus, and token ids."""
    files, root = fs.FileSystem.from_uri(folder)
    with files.open_input_stream(f"{root}/ids/{part['name']}.index") as stream:
        index = stream.read()
    ends = elias_fano.Sequence(index)
    keys = elias_fano.Sequence(index, ends.end)
    width, first = part["width"], 0
    with files.open_input_file(f"{root}/ids/{part['name']}.bin") as store:
        while first < part["documents"]:
            # at most SAMPLE documents, fewer if they are long
            edges = np.r_[ends.select(first - 1, first) if first else [0], ends.select(first, first + elias_fano.SAMPLE)].astype(np.int64)
            count = max(1, int(np.searchsorted(edges, edges[0] + IDS_AT_ONCE, "right")) - 1)
            edges = edges[: count + 1]
            store.seek(int(edges[0]) * width)
            ids = np.frombuffer(store.read(int(edges[-1] - edges[0]) * width), f"<u{width}").astype("<u4")
            cuts = edges - edges[0]
            empty = min(count, max(0, part["nulls"] - first))
            known = keys.select(first + empty - part["nulls"], first + count - part["nulls"])
            known = (known + np.array(part["least"]).view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([None] * empty + known.tolist(), pa.int64()), pa.array(edges[:-1] + start),
                 pa.array([ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                ["id", "start", "ids"],
            )
            first += count


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files: ``id``, ``start`` and ``ids``.

    ``start`` counts the token ids of all documents before it; ``ids`` holds its own, the end id included, as
    little-endian unsigned 32-bit integers.  One task reads one file, in pieces.
    """
    # one row per file
    parts = [row.asDict() for row in spark.read.schema(PARTS).parquet(f"{folder}/parts").orderBy("part").collect()]
    starts = np.cumsum([0, *(part["n_ids"] for part in parts)]).tolist()

    def read(batches):
        for batch in batches:
            for number in batch.column(0).to_pylist():
                yield from _documents(folder, parts[number], starts[number])

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(read, "id long, start long, ids binary")


def run_document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document in token files written for the whole corpus.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4()}"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(spark.read.parquet(table_path(sf_dir, "documents")), "doc_id", "text", tokenizer, folder)
    return read_tokens(spark, folder).select(
        F.col("id").alias("doc_id"), "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
