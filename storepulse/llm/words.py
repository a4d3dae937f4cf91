"""What counts as a word, and a table of words that a Python worker has seen."""

from __future__ import annotations

from pyspark.sql import SparkSession

# A word is a run of characters other than the space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

# How byte-level byte-pair tokenizers cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_TEXTS = 500


def send_few_texts(spark: SparkSession) -> None:
    """Let Spark hand Python BATCH_TEXTS rows at a time, as texts can be long.

    This holds for the session from now on; a lower setting of its own stays.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_TEXTS:
        spark.conf.set(BATCH_SETTING, str(BATCH_TEXTS))


class WordTable:
    """Remembers a packed value per word in bounded memory.

    When the newer table is full it becomes the older one, from which words
    that are still in use are taken over. Long words are not kept.
    """

    def __init__(self, make, most: int = 150_000, longest: int = 64):
        self.make, self.most, self.longest = make, most, longest
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def add(self, word: str) -> bytes:
        """The value of a word that is not in the newer table."""
        found = self.older.get(word)
        if found is None:
            found = self.make(word)
        if len(word) <= self.longest:
            if len(self.newer) >= self.most:
                self.older, self.newer = self.newer, {}
            self.newer[word] = found
        return found

    def all(self, words: list[str]) -> list[bytes]:
        """The values of all words, in order."""
        return [self.newer.get(word) or self.add(word) for word in words]
