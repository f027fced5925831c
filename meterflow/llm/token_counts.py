"""Counting a text's tokens without encoding all of it.

The vocabulary's pieces hold spaces only in front, so no token runs past the
end of a word, and each word's count is the same wherever it stands.  Words
whose whole form is a vocabulary piece that the tokenizer encodes as one token
count as one at sight; only the rest is merged, each distinct word once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.staging import map_batches

SPACE = "▁"  # stands for a space in the vocabulary
_CACHE = 400_000  # distinct merged words a task remembers
_LONG = 200  # longer words are encoded each time and not remembered
_UNITS = re.compile(r" +[^ \n]*|\n[^ \n]*")


class WordCounts(dict):
    """Tokens of each unit of text: a word with the space before it left out, or a line break with the word after it."""

    def __init__(self, model: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in pieces):
            raise ValueError(f"{model}: tokens can run past a space or a line break, so words can't be counted alone")
        words = [p[1:] for p in pieces if p[0] == SPACE and SPACE not in p[1:] and len(p) > 1]
        self.whole = {w: 1 for w, ids in zip(words, self.library.encode(words, num_threads=1)) if len(ids) == 1} | {"": 1}
        super().__init__(self.whole)

    def __missing__(self, unit: str) -> int:
        n = len(self.library.encode(unit))
        if unit[0] == "\n":
            n -= 1  # the library puts a space in front of what it is given
        if len(unit) <= _LONG:
            if len(self) > len(self.whole) + _CACHE:
                self.clear()
                self.update(self.whole)
            self[unit] = n
        return n

    def count(self, text: str | None) -> int:
        """The number of tokens that the library gives for the text."""
        if not text:
            return 0
        text = " " + text.replace(SPACE, " ")
        if "  " in text:
            units = [u[1:] if u[0] == " " else u for u in _UNITS.findall(text)]
        else:
            units = text[1:].replace("\n", " \n").split(" ")
        return sum(map(self.__getitem__, units))


@cache
def _counts(name: str) -> WordCounts:
    return WordCounts(SparkFiles.get(name))


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Per document: ``n_bytes``, ``n_tokens`` and whether it is ``over_limit``.

    ``model`` is a sentencepiece model file, which Spark hands to every
    executor.  A null or empty text has no tokens.
    """
    docs.sparkSession.sparkContext.addFile(model)
    name = model.rpartition("/")[2]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(name)
        for batch in batches:
            tokens = [counts.count(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return map_batches(rows, count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
