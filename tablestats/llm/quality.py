"""Quality rules: a ledger of measurements and failure bits, judged by versioned policies.

``ledger`` measures every text once and sets one bit for each rule that fails.
A policy is a set of rules under a version name. Changing a policy, or asking
what one rule costs, reads only the ledger: the verdict is a bitwise AND, and
``ablations`` counts the documents that a policy would keep without a rule.

Words are runs of characters other than ASCII white space; a null text has
none. Repeated rows are judged one by one, and whole texts are measured.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.llm.corpus import documents, id_and_text, map_slices

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# Name and failing condition of each rule; its place is its bit, so new rules go at the end.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_passages": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "many_symbols": lambda: 100 * F.col("n_symbols") > 10 * F.col("n_words"),
    "repeated_lines": lambda: 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
    "odd_word_length": lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words")),
}
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_passages"],
    "1": ["few_words", "repeated_passages", "many_symbols", "repeated_lines", "odd_word_length"],
}


def _repeated_words(words: list[bytes]) -> int:
    """How many words stand in a window of three words that occurs more than once."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    # Number the pairs first, so that a key of three words fits in 64 bits for any text.
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def measure(text: str) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    words = text.encode("utf-8", "replace").split()
    seen: set[str] = set()
    lines = again = 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            lines += 1
            again += line in seen
            seen.add(line)
    chars = len(text) - sum(map(text.count, SPACES))
    return len(words), chars, sum(map(text.count, SYMBOLS)), lines, again, _repeated_words(words)


def policy_mask(version: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[version])


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: all measurements, and ``failures`` with a bit for each rule that fails."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.array([measure(t) for t in batch.column("text").to_pylist()], np.int64).reshape(-1, len(MEASURES))
        columns = {"doc_id": batch.column("doc_id")} | {m: pa.array(rows[:, i]) for i, m in enumerate(MEASURES)}
        return pa.RecordBatch.from_pydict(columns)

    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    measured = map_slices(rows, run, f"doc_id {id_type}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(fails(), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, fails in enumerate(r for r in RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def breaks(version: str) -> Column:
    """Whether a row of the ledger fails a rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version)).cast("long")) != 0


def ablations(found: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and documents that fail no other rule of the policy.

    ``also_kept`` is what the policy would keep in addition without the rule.
    One pass over the ledger; an empty ledger gives zero counts.
    """
    mask, names = policy_mask(version), list(RULES)
    failed = F.col("failures").bitwiseAND(F.lit(mask).cast("long"))
    sums = []
    for rule in POLICIES[version]:
        bit = F.lit(1 << names.index(rule)).cast("long")
        sums += [F.count_if(failed.bitwiseAND(bit) != 0).alias(f"{rule}_failed"), F.count_if(failed == bit).alias(f"{rule}_alone")]
    counted = found.agg(*sums)
    rows = [F.struct(F.lit(r).alias("rule"), F.col(f"{r}_failed").alias("failed"), F.col(f"{r}_alone").alias("also_kept")) for r in POLICIES[version]]
    return counted.select(F.inline(F.array(*rows)))


def judged_documents(spark: SparkSession, data_dir: str, version: str = "1") -> DataFrame:
    """Measurements of every document and the verdicts of the base policy and of ``version``."""
    found = ledger(documents(spark, data_dir))
    base = breaks("base")
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & ~breaks(version)).alias("kept"), "failures",
    )
