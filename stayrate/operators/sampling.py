"""Random splits, folds and samples with exact counts in each churn class.

Every row draws a seeded hash of its key, so the outcome does not depend on how the input is
ordered or partitioned, and a retried task repeats it. Two narrow passes find the draws at the
wanted ranks; comparing with those labels the rows without shuffling them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from stayrate.functions.labels import is_labelled
from stayrate.functions.measures import ceil_fraction
from stayrate.operators.ordering import running_totals
from stayrate.sources.storage import materialize, new_run_folder
from stayrate.sources.tables import stored

SEED = 42
TRAIN, HOLDOUT = "train", "holdout"
COPY_NO_COL = "copy_no"

_BUCKET_BITS = 16


@dataclass(frozen=True)
class SplitConfig:
    """The share of each class that trains, the folds it is dealt into, and the seed."""

    train_share: Fraction = Fraction(7, 10)
    folds: int = 10
    seed: int = SEED


DEFAULT_SPLIT = SplitConfig()


def _seeded_hash(purpose: str, seed: int, key: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(purpose), F.lit(seed), *key)


def _compute_class_cutoffs(
    rows: DataFrame, draw: Column, ranks: Callable[[Column], list[Column]]
) -> list[Row]:
    """``churn, size, cutoff_no, draw``: the draw at each of ``ranks(size)`` in each class."""
    draws = rows.select("churn", draw.alias("draw")).withColumn(
        "bucket", F.shiftright("draw", 64 - _BUCKET_BITS)
    )
    # The windows below see the 65,536 bucket counts of a class, then the draws of one bucket.
    in_class = Window.partitionBy("churn")
    place = F.col("rank") - (F.col("through") - F.col("count"))
    targets = (
        draws.groupBy("churn", "bucket")
        .count()
        .withColumn("through", F.sum("count").over(in_class.orderBy("bucket")))
        .withColumn("size", F.sum("count").over(in_class))
        .select(
            "*", F.posexplode(F.array(*ranks(F.col("size")))).alias("cutoff_no", "rank")
        )
        .filter(place.between(1, F.col("count")))
        .select("churn", "bucket", "size", "cutoff_no", place.alias("place"))
    )
    in_bucket = Window.partitionBy("churn", "cutoff_no").orderBy("draw")
    return sorted(
        draws.join(F.broadcast(targets), ["churn", "bucket"])
        .withColumn("found", F.row_number().over(in_bucket) == F.col("place"))
        .filter("found")
        .select("churn", "size", "cutoff_no", "draw")
        .collect()
    )


def _lookup_cutoff_value(
    draw: Column, cutoffs: list[Row], value: Callable[[Row], float]
) -> Column:
    """The value of the first cutoff of the row's class that its draw does not exceed."""
    matches = (
        F.when((F.col("churn") == cutoff.churn) & (draw <= cutoff.draw), value(cutoff))
        for cutoff in cutoffs
    )
    return F.coalesce(*matches, F.lit(None))


def assign_split(
    rows: DataFrame,
    rule: SplitConfig = DEFAULT_SPLIT,
    key: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Add ``draw``, ``fold`` and ``split`` to the labelled rows, which ``key`` must tell apart.

    Of a class's n rows exactly ceil(n * train_share) train, in folds numbered from 1 whose sizes
    differ by at most one. The rest are the holdout and have no fold.
    """
    rows = rows.filter(is_labelled())
    draw = _seeded_hash("split", rule.seed, key)

    def fold_ends(size: Column) -> list[Column]:
        training = ceil_fraction(size, rule.train_share)
        return [
            ceil_fraction(training, Fraction(n + 1, rule.folds))
            for n in range(rule.folds)
        ]

    cutoffs = _compute_class_cutoffs(rows, draw, fold_ends)
    fold = _lookup_cutoff_value(
        F.col("draw"), cutoffs, lambda cutoff: cutoff.cutoff_no + 1
    )
    return (
        rows.withColumn("draw", draw)
        .withColumn("fold", fold.cast("int"))
        .withColumn("split", F.when(F.isnull("fold"), HOLDOUT).otherwise(TRAIN))
    )


def number_duplicates(rows: DataFrame, key: str = "customer_id") -> DataFrame:
    """Add ``copy_no``, which tells apart rows that share a key, or all lack one.

    Rows are numbered by their content, so only identical ones can trade numbers between runs.
    The first gets null, which hashes skip: an account that occurs once keeps its usual draw.
    """
    repeated = (
        rows.groupBy(F.col(key).alias("_repeated")).count().filter(F.col("count") > 1)
    )
    repeated = stored(repeated, new_run_folder(rows.sparkSession, "repeated-keys"))
    is_repeated = F.col(key).eqNullSafe(F.col("_repeated"))
    first = F.lit(None).cast("long")
    if repeated.isEmpty():
        return rows.withColumn(COPY_NO_COL, first)

    tagged = rows.join(repeated, is_repeated, "left_semi").withColumns(
        {"_content": F.xxhash64(*rows.columns), "_row": F.monotonically_increasing_id()}
    )
    # Generated ids must be fixed before they steer a shuffle, or a retry could lose rows.
    numbered = running_totals(
        materialize(tagged), ["_content", "_row"], {COPY_NO_COL: F.lit(1)}, [key]
    )
    copies = numbered.select(
        *rows.columns, F.nullif(F.col(COPY_NO_COL), F.lit(1)).alias(COPY_NO_COL)
    )
    singles = rows.join(repeated, is_repeated, "left_anti").withColumn(
        COPY_NO_COL, first
    )
    return stored(
        singles.union(copies), new_run_folder(rows.sparkSession, "numbered-rows")
    )


def sample_per_class(
    rows: DataFrame, size: int, seed: int = SEED, key: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Exactly min(n, size) of each class's n rows, with a ``weight`` that sums back to n."""
    rows = rows.filter(is_labelled())
    draw = _seeded_hash("sample", seed, key)
    cutoffs = _compute_class_cutoffs(rows, draw, lambda n: [F.least(n, F.lit(size))])
    weight = _lookup_cutoff_value(
        draw, cutoffs, lambda cutoff: cutoff.size / min(cutoff.size, size)
    )
    return rows.withColumn("weight", weight.cast("double")).filter(
        F.isnotnull("weight")
    )


def split_by_membership(
    rows: DataFrame, used: DataFrame, key: str = "customer_id"
) -> DataFrame:
    """Add ``split``: train where the key occurs in ``used``, however often, and else holdout."""
    members = used.select(key).distinct().withColumn("split", F.lit(TRAIN))
    return rows.join(members, key, "left").fillna(HOLDOUT, "split")
