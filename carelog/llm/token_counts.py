"""Numbers of tokens that a vocabulary with word ends gives whole texts.

White space parts a text into chunks that are tokenised apart. Most chunks are made of pre-tokens
that the vocabulary holds whole. Which strings those are is proved beforehand, by having the
tokenizer encode every vocabulary string alone. Such pre-tokens count one each; the tokenizer merges
only the rest, each distinct one once.
"""

from __future__ import annotations

import json
import os
import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer, decoders

from carelog.llm.text_udf import text_function

#: Unicode's White_Space characters, spelled out since Python's \s has four more.
CHUNK = re.compile("[^\t-\r \x85\xa0  -     　]+")
#: The tokenizer file's own split pattern, for ASCII text.
PRE_TOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
#: Distinct chunks that one task keeps beside the proven strings; beyond it, only those of the texts
#: at hand stay.
TABLE_CHUNKS = 400_000


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's strings that, encoded alone, come out as one token."""
    end, of_bytes = tokenizer.model.end_of_word_suffix, decoders.ByteLevel()
    strings = sorted(of_bytes.decode([name.removesuffix(end)])
                     for name in tokenizer.get_vocab(False) if name.endswith(end))
    found = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for s, tokens in zip(strings, found)
            if len(tokens.ids) == 1 and CHUNK.fullmatch(s)]


class ChunkCounts:
    """Token counts of texts under one tokenizer, with a table of known chunks."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str], limit: int = TABLE_CHUNKS):
        self.tokenizer = tokenizer
        self.whole = dict.fromkeys(whole, 1)
        self.limit = limit
        self.known = dict(self.whole)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def learn(self, chunks: list[str]) -> None:
        """Adds the counts of unknown chunks: pre-tokens held whole count one, the tokenizer
        merges the others."""
        whole, known, merge = self.whole, self.known, {}
        for chunk in chunks:
            if not (chunk.isascii() and chunk.isprintable()):
                merge[chunk] = [chunk]
                continue
            parts = PRE_TOKEN.findall(chunk.lower())
            rest = [part for part in parts if part not in whole]
            known[chunk] = len(parts) - len(rest)
            if rest:
                merge[chunk] = rest
        rest = list(set().union(*merge.values()))
        found = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        sizes = dict(zip(rest, map(len, found)))
        for chunk, parts in merge.items():
            known[chunk] = known.get(chunk, 0) + sum(map(sizes.__getitem__, parts))

    def count(self, texts: list[str]) -> list[int]:
        out, rows = [0] * len(texts), []
        for i, text in enumerate(texts):
            # special strings inside a text are one token each and part what is around them
            if self.special and self.special.search(text):
                out[i] = len(self.special.findall(text))
                text = self.special.sub(" ", text)
            rows.append(CHUNK.findall(text))
        met = set().union(*rows)
        new = met - self.known.keys()
        if len(new) + len(self.known) > self.limit + len(self.whole):
            # what these texts use again is likely to come back
            self.known = self.whole | {c: self.known[c] for c in met - new}
        self.learn(list(new))
        return [n + sum(map(self.known.__getitem__, row)) for n, row in zip(out, rows)]


def token_count(text: Column, spark: SparkSession, tokenizer_json: str) -> Column:
    """Tokens in each whole text, without begin, end or added special tokens; 0 for null and empty
    texts. ``tokenizer_json`` is the content of a tokenizer file whose words end in a mark and
    whose white space is dropped."""
    settings = json.loads(tokenizer_json)
    if not settings["model"].get("end_of_word_suffix"):
        raise ValueError("the tokenizer must mark word ends and drop white space")
    shared = spark.sparkContext.broadcast(
        (tokenizer_json, whole_tokens(Tokenizer.from_str(tokenizer_json))))

    def build():
        # Spark already runs a task on each core
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        content, whole = shared.value
        return ChunkCounts(Tokenizer.from_str(content), whole).count

    return F.coalesce(text_function(build, LongType())(text), F.lit(0).cast("long"))
