"""SentencePiece ids of texts, and texts of ids.

In most models no vocabulary piece holds a white-space marker after another character. Merges then
never cross from one marked word into the next, so a text's ids are the ids of its marked words in
order. Each task keeps a table of the distinct marked words it has met, has the library segment
each of them once, and joins their ids back by position.
"""

from __future__ import annotations

import re
from array import array
from itertools import chain

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from carelog.llm.text_udf import text_function

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
#: Distinct marked words that one task keeps; beyond it, only those of the texts at hand stay.
TABLE_WORDS = 200_000

PIECES = StructType([
    StructField("ids", ArrayType(IntegerType(), False)),
    StructField("decoded", StringType()),
])


class WordTable:
    """Encodes and decodes with one model, segmenting each distinct marked word once. The table
    holds ids as packed 32-bit integers, so a text's ids are one concatenation."""

    def __init__(self, model: bytes, limit: int = TABLE_WORDS):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.limit = limit
        names = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        probe = "ﬁ  x "
        self.by_word = (not any(re.search(f"[^{MARK}]{MARK}", name) for name in names)
                        and self.model.normalize(probe) == MARK + probe.replace(" ", MARK))
        # the library gives an empty text no marker, so a marker alone is looked up by name
        self.start = {MARK: array("i", [self.model.piece_to_id(MARK)]).tobytes()}
        self.ids = dict(self.start)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]
        rows = [MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else []
                for text in texts]
        met = set(chain.from_iterable(rows))
        new = met - self.ids.keys()
        if len(new) + len(self.ids) > self.limit:
            # what these texts use again is likely to come back
            self.ids = self.start | {word: self.ids[word] for word in met - new}
        words = list(new)
        for word, ids in zip(words, self.model.encode([w[1:] for w in words], num_threads=1)):
            self.ids[word] = array("i", ids).tobytes()
        return [np.frombuffer(b"".join(map(self.ids.__getitem__, row)), np.int32) for row in rows]

    def decode(self, rows: list[np.ndarray]) -> list[str]:
        return self.model.decode([row.tolist() for row in rows], num_threads=1) if rows else []


def pieces(text: Column, spark: SparkSession, model: bytes) -> Column:
    """Struct of a text's ``ids`` (no begin or end ids) and the text ``decoded`` from them.

    Null and empty texts give no ids and ''. ``model`` is the content of a .model file, which the
    executors need not have.
    """
    shared = spark.sparkContext.broadcast(model)

    def build():
        table = WordTable(shared.value)

        def work(texts: list[str]) -> list[dict]:
            ids = table.encode(texts)
            return [{"ids": i, "decoded": d} for i, d in zip(ids, table.decode(ids))]

        return work

    return text_function(build, PIECES)(text)


def with_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``piece_ids`` and ``decoded_text``; columns of those names are
    replaced, all others and every row stay as they are."""
    found = docs.withColumn("decoded_text", pieces(F.col(text), docs.sparkSession, model))
    return (found.withColumn("piece_ids", F.col("decoded_text.ids"))
            .withColumn("decoded_text", F.col("decoded_text.decoded")))
