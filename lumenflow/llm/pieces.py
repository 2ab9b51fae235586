"""SentencePiece encoding through a table of distinct chunks.

A text is marked as the library marks it: one marker in front and one for every space. In models whose
pieces hold markers only at their start, no piece can cross from a word into the next marker, so
the chunks between such borders are segmented independently. Each task segments a distinct chunk once, keeps its
ids in one flat array, and joins them back by the chunks' positions in the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.llm.memory import tidy
from lumenflow.sources.tables import table_path

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
ENCODED_SCHEMA = "doc_id long, ids array<int>, decoded string"
BATCH_BYTES = 2_000_000
#: About 25 MB.
TABLE_CHUNKS = 100_000
_CHUNKS = re.compile(f"{MARKER}+[^{MARKER}]*")
_CROSSING = re.compile(f"[^{MARKER}]{MARKER}")


def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """Load a model and make sure that its pieces keep to the chunks."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if any(_CROSSING.search(model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError(f"{path}: pieces cross white space, so chunks can't be encoded on their own")
    return model


class ChunkTable(dict):
    """Number of each distinct chunk, with all chunks' ids in one array and their decoded texts in a list."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.waiting: list[str] = []
        self.decoded: list[str] = []
        self.ids = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def __missing__(self, chunk: str) -> int:
        number = self[chunk] = len(self)
        # The library puts the first marker back itself.
        self.waiting.append(chunk[1:].replace(MARKER, " "))
        return number

    def segment_waiting(self) -> None:
        if self.waiting:
            # A space at the end of a text is a marker alone, which the library wouldn't put back.
            found = [ids if text else [self.model.piece_to_id(MARKER)] for text, ids in
                     zip(self.waiting, self.model.encode(self.waiting, num_threads=1), strict=True)]
            self.decoded += self.model.decode(found, num_threads=1)
            ends = np.cumsum([len(ids) for ids in found]) + self.starts[-1]
            self.ids = np.concatenate([self.ids, *(np.asarray(ids, np.int32) for ids in found)])
            self.starts = np.concatenate([self.starts, ends])
            self.waiting = []

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Ids and decoded text of each text."""
        if len(self) > TABLE_CHUNKS:
            self.forget()
        chunks = [_CHUNKS.findall(MARKER + text.replace(" ", MARKER)) if text else [] for text in texts]
        numbers = [np.fromiter(map(self.__getitem__, found), np.int64, len(found)) for found in chunks]
        self.segment_waiting()
        every = np.concatenate([np.empty(0, np.int64), *numbers])
        lengths = np.diff(self.starts)[every]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[every] - ends + lengths, lengths) + np.arange(lengths.sum())]
        last = np.cumsum([0, *map(len, numbers)])
        offsets = np.r_[0, ends][last].astype(np.int32)
        decoded = [" ".join(map(self.decoded.__getitem__, found.tolist())) for found in numbers]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32())), pa.array(decoded, pa.string())


def _slices(lengths: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Runs of consecutive texts of about ``most`` bytes."""
    first = total = 0
    for i, length in enumerate(lengths):
        total += length
        if total >= most or i == len(lengths) - 1:
            yield first, i + 1
            first, total = i + 1, 0


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, decoded) of every whole text, as the library encodes and decodes it without begin or end ids.

    Missing and empty texts have no ids and decode to an empty text. Rows are handled one by one, so
    repeated rows, an empty table and further columns need no special care. Executors read
    ``model_file`` from their own disk, where a cluster distributes it with the job.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(load_model(model_file))
        for batch in batches:
            texts = batch.column("text")
            for first, last in _slices(pc.binary_length(texts).fill_null(0).to_pylist(), BATCH_BYTES):
                ids, decoded = table.encode([text or "" for text in texts[first:last].to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:last], ids, decoded],
                                                 names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidy(encode), ENCODED_SCHEMA)


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def documents_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ids and digests of the ids and of the decoded text, for the whole documents table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return encode_documents(docs, default_model()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
