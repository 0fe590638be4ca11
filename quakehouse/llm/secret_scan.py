"""Detect and redact secrets in documents, using a random forest to filter out false positives.

The forest is trained on labelled findings with Spark ML and then compiled into one SQL
expression, so a scan is a projection: nothing is shuffled, and no Python runs on the executors.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.llm.corpus import pack_row
from quakehouse.llm.secret_features import CANDIDATE_PATTERN, CONTEXT_CHARS, features
from quakehouse.operators.reuse import cached, with_pushdown_barrier

MASK = "[SECRET]"

_CANDIDATE_FIELDS = ("value", "before", "after", "path")
_TREE_LINE = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<limit>\S+)\)|Predict: (?P<vote>\d)"
)


@dataclass(frozen=True)
class SecretForest:
    """Random forest whose trees are SQL expressions predicting 0 or 1 from a ``measures`` array."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        n_trees: int = 25,
        max_depth: int = 10,
        max_rows: int = 50_000,
    ) -> "SecretForest":
        """Train on rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

        Drops unlabelled rows and samples at most ``max_rows`` by hash. Raises ``ValueError`` if
        no rows remain.
        """
        sample = (
            labelled.select(
                *_CANDIDATE_FIELDS, F.col("is_secret").cast("double").alias("label")
            )
            .where(F.col("label").isNotNull())
            .orderBy(F.xxhash64(*_CANDIDATE_FIELDS, "label"))
            .limit(max_rows)
        )
        train_df = with_pushdown_barrier(
            sample, measures=array_to_vector(features(F.struct(*_CANDIDATE_FIELDS)))
        )
        classifier = RandomForestClassifier(
            featuresCol="measures",
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            minInstancesPerNode=2,
            seed=0,
        )
        with cached(train_df):
            if train_df.isEmpty():
                raise ValueError("There are no labelled findings to learn from.")
            model = classifier.fit(train_df)
        return cls(
            tuple(
                _tree_to_sql(_TREE_LINE.finditer(t.toDebugString)) for t in model.trees
            )
        )

    def votes(self, features_col: str) -> Column:
        """Return the mean tree vote for each feature array in the array column ``features_col``."""
        vote_sum = " + ".join(self.trees)
        return F.expr(
            f"transform({features_col}, measures -> ({vote_sum}) / {len(self.trees)})"
        )

    def classify(self, findings: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` to rows that have a finding's fields as columns."""
        features_df = with_pushdown_barrier(
            findings, _measures=F.array(features(F.struct(*_CANDIDATE_FIELDS)))
        )
        return features_df.withColumn("probability", self.votes("_measures")[0]).drop(
            "_measures"
        )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Score every candidate in every row and redact those with a probability above ``threshold``.

    The result has ``doc_id``, ``n_candidates``, ``n_secrets``, the ``findings`` in text order (each
    with its ``probability`` and ``is_secret``, for review and retraining), ``redacted_text``, and
    the input row, nested in the struct ``document`` to avoid column name collisions.

    Rows are processed independently, so duplicate rows and null ids are preserved. Null text has no
    findings and stays null, a null path is treated as empty, long texts are not truncated, and
    empty input returns no rows.
    """
    text = F.coalesce("text", F.lit(""))
    path = F.col(path_col).cast("string").alias("path")
    df = docs.select("doc_id", "text", path, pack_row(docs).alias("document"))
    df = with_pushdown_barrier(
        df, matches=F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)
    )
    has_matches = F.size("matches") > 0
    prefixes = F.when(
        has_matches, F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 1)
    )
    df = with_pushdown_barrier(
        df, leads=prefixes, gaps=F.when(has_matches, F.split(text, CANDIDATE_PATTERN))
    )

    def build_finding(match: Column, idx: Column) -> Column:
        # Keep the cue in the context window, even after long padding or inside the previous match.
        prefix = F.col("leads")[idx]
        collapsed_prefix = F.regexp_replace(prefix, r"[\s\h]+", " ")
        before = F.concat_ws(
            "", F.get("matches", idx - 1), F.col("gaps")[idx], collapsed_prefix
        )
        return F.struct(
            F.substr(match, F.length(prefix) + 1).alias("value"),
            F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.col("gaps")[idx + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            "path",
        )

    def add_prediction(finding: Column, probability: Column) -> Column:
        scored = finding.withField("probability", probability)
        return scored.withField("is_secret", probability > threshold)

    def redact_segment(finding: Column, idx: Column) -> Column:
        replacement = F.when(finding["is_secret"], MASK).otherwise(finding["value"])
        return F.concat(F.col("leads")[idx], replacement, F.col("gaps")[idx + 1])

    df = with_pushdown_barrier(df, candidates=F.transform("matches", build_finding))
    df = df.withColumn("measured", F.transform("candidates", features))
    df = with_pushdown_barrier(
        df, findings=F.zip_with("candidates", forest.votes("measured"), add_prediction)
    )

    n_secrets = F.size(F.filter("findings", lambda finding: finding["is_secret"]))
    redacted = F.concat_ws(
        "", F.col("gaps")[0], F.transform("findings", redact_segment)
    )
    return df.select(
        "doc_id",
        F.size("findings").cast("long").alias("n_candidates"),
        n_secrets.cast("long").alias("n_secrets"),
        "findings",
        F.when(n_secrets > 0, redacted).otherwise(F.col("text")).alias("redacted_text"),
        "document",
    )


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    """Consume the next subtree from a pre-order node iterator and convert it to SQL."""
    node = next(nodes)
    if node["vote"]:
        return node["vote"]
    condition = f"measures[{node['feature']}] <= {node['limit']}D"
    return f"IF({condition}, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"
