"""Quality rules, run as a short-circuit cascade.

A document is dropped if any rule rejects it, so rule order affects cost but never which documents
are kept. Each rule is profiled on a sample. The rules then run in descending order of rejections
per unit of time, stopping at a document's first rejection.
"""

import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.corpus import pack_documents, unpack_documents
from wardline.llm.quality_rules import MEASURES, RULES, Rule, Text
from wardline.llm.tasks import make_arrow_udf, map_batches, utf8_texts


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for `rules` on a sample, with each rule identified by its index.

    `nanoseconds` is each rule's total time on the sample. `outcomes` counts the sampled
    documents by the set of rules that reject them.
    """

    rules: Sequence[Rule]
    nanoseconds: Sequence[int]
    outcomes: Mapping[frozenset[int], int]

    def cascade(self) -> list[Rule]:
        """Order rules greedily by rejections per unit cost, counting each document only once.

        A rule that only rejects documents already rejected by earlier rules moves to the end.
        Rules with no additional rejections are ordered by ascending cost.
        """
        pending, remaining, ordered = (
            list(range(len(self.rules))),
            dict(self.outcomes),
            [],
        )

        def score_rule(index: int) -> tuple[float, int]:
            rejected = sum(
                count for failed, count in remaining.items() if index in failed
            )
            return rejected / max(self.nanoseconds[index], 1), -self.nanoseconds[index]

        while pending:
            best = max(pending, key=score_rule)
            pending.remove(best)
            ordered.append(self.rules[best])
            remaining = {
                failed: n for failed, n in remaining.items() if best not in failed
            }
        return ordered


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
) -> RuleProfile:
    """Profile every rule on a uniform sample of about `sample_size` documents from `docs`."""
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample_results = map_batches(
        docs.select("text").sample(fraction=fraction, seed=1),
        partial(_profile_batch, rules),
        "failed array<int>, nanoseconds array<bigint>",
    )
    total_times = F.array(
        *[F.sum(F.col("nanoseconds")[index]) for index in range(len(rules))]
    )
    outcomes = sample_results.groupBy("failed").agg(F.count("*"), total_times).collect()
    return RuleProfile(
        rules,
        [
            sum(timings[index] for _, _, timings in outcomes)
            for index in range(len(rules))
        ],
        {frozenset(failed): count for failed, count, _ in outcomes},
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = MEASURES,
    sample_size: int = 2000,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the `Text` counts named in `measures` to every document.

    Each row is evaluated independently on its full text, regardless of length, id or duplicates.
    A null or empty text has no words and zero counts. `rejected_by` is the first rule in the
    cascade to reject the row. If several rules would reject it, the value depends on measured
    timings and may vary between runs; `kept` is deterministic.
    Other columns pass through unless a result column has the same name. Empty input returns no
    rows.
    """
    result_columns = {name: f"verdict.{name}" for name in (*measures, "rejected_by")}
    evaluated = _apply_quality_rules(docs, rules, measures, sample_size)
    return unpack_documents(
        evaluated, **result_columns, kept=F.col("verdict.rejected_by").isNull()
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
) -> DataFrame:
    """Return the rows of `docs` that pass every rule, unchanged."""
    return unpack_documents(
        _apply_quality_rules(docs, rules, (), sample_size).where(
            "verdict.rejected_by IS NULL"
        )
    )


def _apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], measures: Sequence[str], sample_size: int
) -> DataFrame:
    cascade = profile_rules(docs, rules, sample_size).cascade()
    schema = ", ".join([*(f"{name} bigint" for name in measures), "rejected_by string"])
    cascade_udf = make_arrow_udf(
        docs.sparkSession, partial(_run_cascade, cascade, measures), schema
    )
    return pack_documents(docs).select("row", cascade_udf("row.text").alias("verdict"))


def _run_cascade(
    cascade: Sequence[Rule], measures: Sequence[str], texts: pa.Array
) -> pa.Array:
    results = []
    for text in map(Text, utf8_texts(texts)):
        rejected_by = next((rule.name for rule in cascade if rule.rejects(text)), None)
        results.append((*(getattr(text, name) for name in measures), rejected_by))
    fields = [*((name, pa.int64()) for name in measures), ("rejected_by", pa.string())]
    return pa.array(results, pa.struct(fields))


def _profile_batch(
    rules: Sequence[Rule], batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    results = []
    for content in utf8_texts(batch["text"]):
        failed, nanoseconds = [], []
        for index, rule in enumerate(rules):
            # Use a new `Text` per rule so values cached by other rules don't skew the timing.
            start_ns = time.thread_time_ns()
            if rule.rejects(Text(content)):
                failed.append(index)
            nanoseconds.append(time.thread_time_ns() - start_ns)
        results.append({"failed": failed, "nanoseconds": nanoseconds})
    schema = pa.schema(
        {"failed": pa.list_(pa.int32()), "nanoseconds": pa.list_(pa.int64())}
    )
    yield pa.RecordBatch.from_pylist(results, schema)
