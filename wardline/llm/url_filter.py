"""URL filtering: static allow and block rules first, then gradient-boosted trees for other URLs.

The model uses only lexical features. It is trained with Spark ML on a bounded sample and then
compiled to a single SQL expression, so scoring a table is a projection with no shuffle or UDF.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardline.llm.corpus import store, unpack_documents
from wardline.session import new_workspace_path

_URL_PART_PATTERNS = {
    "host": "://([^/?#]*)",
    "path": "://[^/?#]*([^?#]*)",
    "query": r"://[^?#]*\?([^#]*)",
}

# Hostname keywords that indicate gambling, adult content, pill shops, spam or ad tracking.
UNWANTED_HOST_WORDS = (
    *(
        "ads",
        "adult",
        "bet",
        "bets",
        "betting",
        "casino",
        "escort",
        "jackpot",
        "pills",
        "poker",
    ),
    *("porn", "sex", "slots", "spam", "viagra", "warez", "xxx"),
)
_COMMON_SUFFIXES = "('com', 'org', 'net', 'edu', 'gov')"


def _count_chars_sql(column: str, characters: str) -> str:
    return f"regexp_count({column}, r'[{characters}]')"


def _entropy_sql(column: str) -> str:
    """Return SQL for the Shannon entropy of a string's characters, in bits."""
    char_freq = f"(1 - length(replace({column}, one, '')) / length({column}))"
    distinct_chars = f"array_remove(array_distinct(split({column}, '')), '')"
    return f"aggregate({distinct_chars}, 0D, (bits, one) -> bits - {char_freq} * log2({char_freq}))"


# Feature name -> SQL expression over `url` and its components.
FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "path_depth": _count_chars_sql("path", "/"),
    "host_depth": _count_chars_sql("host", "."),
    "digit_ratio": f"try_divide({_count_chars_sql('url', '0-9')}, length(url))",
    "host_digit_ratio": f"try_divide({_count_chars_sql('host', '0-9')}, length(host))",
    "host_vowel_ratio": f"try_divide({_count_chars_sql('host', 'aeiou')}, length(host))",
    "host_hyphens": _count_chars_sql("host", "-"),
    "escapes": _count_chars_sql("url", "%@"),
    "url_entropy": _entropy_sql("url"),
    "host_entropy": _entropy_sql("host"),
    "parameters": "regexp_count(query, '[^&]+')",
    "query_length": "length(query)",
    "suffix_length": "length(substring_index(host, '.', -1))",
    "suffix_is_common": f"int(substring_index(host, '.', -1) IN {_COMMON_SUFFIXES})",
    "suffix_digits": _count_chars_sql("substring_index(host, '.', -1)", "0-9"),
    "domain_length": "length(substring_index(host, '.', -2))",
    "extension_length": "length(regexp_extract(path, r'[.]([^./]*)$'))",
}


@dataclass(frozen=True)
class UrlRule:
    """Assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{self.host}")
        return host_matches & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """A GBT model compiled to `block_probability`, a SQL expression over the `FEATURES` columns."""

    block_probability: str

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_rows: int = 20_000,
        num_trees: int = 12,
        max_depth: int = 4,
    ) -> Self:
        """Learn from `url` and the boolean `blocked`, on at most `max_rows` distinct rows.

        The sample is drawn by a hash of the URL. Rows with a null in either column are ignored.
        With one class only the model always gives that class, and with no rows it allows all.
        """
        df = labelled_df.select(
            "url", F.col("blocked").cast("double").alias("label")
        ).dropna()
        url_count = max(df.agg(F.approx_count_distinct("url")).first()[0], 1)
        sampled_df = df.where(
            F.pmod(F.xxhash64("url"), F.lit(url_count)) < max_rows
        ).distinct()
        train_df = sampled_df.orderBy(F.xxhash64("url"), "label").limit(max_rows)
        train_df = store(_with_features(train_df).select("label", *FEATURES))
        classes = [
            row["label"] for row in train_df.select("label").distinct().collect()
        ]
        if len(classes) < 2:
            return cls(f"{max(classes, default=0.0)}D")
        features_df = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(train_df)
        classifier = GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=1
        )
        return cls(_model_to_sql(labelled_df.sparkSession, classifier.fit(features_df)))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_probability` and `verdict` ("allow" or "block") for `url`.

    The host follows the first `://`, with A-Z lowercased; the path ends at `?` or `#`. A URL that
    is null or has no `://` gets an empty host and path, matches no rule, and falls back to the
    model. The longest matching rule takes precedence, with ties going to the first listed. Each
    row is classified independently on its full URL, so duplicates get the same result.
    Other columns pass through unless an output column replaces them. Empty input returns no rows.
    """
    matched_rule = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(reversed(rules), key=lambda rule: len(rule.name)):
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = F.when(rule.fits(), rule_struct).otherwise(matched_rule)
    scored_df = _with_features(
        pages.select(F.struct("*").alias("row"), "url")
    ).withColumns(
        {"rule": matched_rule, "probability": F.expr(model.block_probability)}
    )
    return unpack_documents(
        scored_df,
        host="host",
        path="path",
        rule="rule.name",
        verdict=F.expr(
            "coalesce(rule.verdict, IF(probability > 0.5, 'block', 'allow'))"
        ),
        block_probability="probability",
    )


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Weakly label an unlabelled crawl: `blocked` if the host of `url` has a token in `words`."""
    host_words = F.split(_url_parts()["host"], "[^a-z]+")
    return pages.select(
        "url", F.arrays_overlap(host_words, F.lit(list(words))).alias("blocked")
    )


def _url_parts() -> dict[str, Column]:
    url = F.coalesce("url", F.lit(""))
    parts = {
        name: F.regexp_extract(url, pattern, 1)
        for name, pattern in _URL_PART_PATTERNS.items()
    }
    host = F.translate(parts["host"], ascii_uppercase, ascii_lowercase)
    return parts | {"url": url, "host": host}


def _with_features(df: DataFrame) -> DataFrame:
    features = {
        name: F.expr(f"coalesce(double({sql}), 0D)") for name, sql in FEATURES.items()
    }
    return df.withColumns(_url_parts()).withColumns(features)


def _model_to_sql(spark: SparkSession, model: GBTClassificationModel) -> str:
    """Compile the probability of class 1 to SQL, reading the tree nodes from the saved model."""
    model_path = new_workspace_path(spark, "url-model")
    model.write().save(model_path)
    nodes = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes_by_id = {(node["treeID"], node["id"]): node for node in nodes}
    terms = (
        f"{weight!r}D * {_subtree_to_sql(nodes_by_id, i, 0)}"
        for i, weight in enumerate(model.treeWeights)
    )
    return f"1 / (1 + exp(-2 * ({' + '.join(terms)})))"


def _subtree_to_sql(
    nodes: Mapping[tuple[int, int], Row], tree_id: int, node_id: int
) -> str:
    node = nodes[tree_id, node_id]
    if node["leftChild"] < 0:
        return f"{node['prediction']!r}D"
    feature_index, (threshold,), _ = node["split"]
    left, right = (
        _subtree_to_sql(nodes, tree_id, node[side])
        for side in ("leftChild", "rightChild")
    )
    return f"IF({list(FEATURES)[feature_index]} <= {threshold!r}D, {left}, {right})"
