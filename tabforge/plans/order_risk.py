"""The order-risk table: a labelled table built from the shared order tables.

It joins orders to customers and nations, plants a learnable label
(``at_risk``) and a noise label (``fulfilled``), and runs the same
split, indexing, forest and evaluation as the attrition model.  The join
to customers is a shuffle join on the customer key (adaptive execution
turns it into a broadcast when the customer side is measured small);
nations are a fixed 25-row dimension.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.hashing import keyed_split_col
from tabforge.operators.forest import exact_forest, forest
from tabforge.operators.vocabulary import collect_labels, vocabulary
from tabforge.plans.duckdb_sql import split_expr
from tabforge.plans.training import split_metrics
from tabforge.sources.tables import read_table

CATEGORIES = ["o_orderpriority", "c_mktsegment", "n_name"]
NUMERIC = ["o_totalprice", "c_acctbal"]


def order_risk_view(spark: SparkSession, root: str) -> DataFrame:
    """One row per order joined to its customer and nation, with both labels."""
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderpriority")
    customer = read_table(spark, root, "customer").select("c_custkey", "c_nationkey", "c_acctbal", "c_mktsegment")
    nation = read_table(spark, root, "nation").select("n_nationkey", "n_name")
    joined = orders.join(customer, orders.o_custkey == customer.c_custkey).join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
    at_risk = (F.col("o_orderpriority").isin("1-URGENT", "2-HIGH") & (F.col("c_acctbal") < 3000)) | (F.col("o_totalprice") > 450000)
    return joined.select(
        F.col("o_orderkey").alias("row_id"),
        "o_totalprice",
        "c_acctbal",
        "o_orderpriority",
        "c_mktsegment",
        "n_name",
        F.lit("Y").alias("constant_flag"),
        F.when(F.col("o_orderstatus") == "F", "Yes").otherwise("No").alias("fulfilled"),
        F.when(F.coalesce(at_risk, F.lit(False)), "Yes").otherwise("No").alias("at_risk"),
    )


def order_risk_split(spark: SparkSession, root: str) -> DataFrame:
    """``(row_id, split)`` by the keyed hash rule."""
    return order_risk_view(spark, root).select("row_id", keyed_split_col("row_id").alias("split"))


def _indexers(train: DataFrame, columns: list[str]) -> tuple[list[StringIndexerModel], int]:
    """One fitted indexer per column (training rows only) and the largest vocabulary size."""
    labels = collect_labels(vocabulary(train, columns), columns)
    models = [StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=c + "_Idx", handleInvalid="keep") for c in columns]
    return models, max(len(v) for v in labels.values())


def order_risk_entry(spark: SparkSession, root: str) -> DataFrame:
    """Learn the planted ``at_risk`` rule: split sizes, forest error and baseline error.

    An order with a missing price or balance cannot be placed in the trees,
    so it is left out of both splits (the counts are of the rows used); a
    missing category goes to its indexer's extra bucket.  The joined view is
    kept (memory, then disk) for the vocabulary, the forest's passes and
    the evaluation, and released before the one-row result is returned.
    """
    view = (
        order_risk_view(spark, root)
        .select(
            "row_id", *NUMERIC, *CATEGORIES, F.when(F.col("at_risk") == "Yes", 1).otherwise(0).alias("label"),
            keyed_split_col("row_id").alias("split"),
        )
        .where(" AND ".join(f"{c} IS NOT NULL" for c in NUMERIC))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        train = view.where(F.col("split") == "train")
        indexers, largest = _indexers(train, CATEGORIES)
        vec = VectorAssembler(inputCols=NUMERIC + [c + "_Idx" for c in CATEGORIES], outputCol="features", handleInvalid="keep")
        est = forest(max_bins=max(32, largest + 1))
        model = Pipeline(stages=[*indexers, vec, est]).fit(train.sortWithinPartitions("row_id"))
        valid = view.where(F.col("split") == "valid")
        scored = train.select("split", "label", F.lit(None).cast("double").alias("prediction")).unionByName(
            model.transform(valid).select("split", "label", "prediction")
        )
        m = split_metrics(scored).select("n_train", "n_valid", "rmse", "baseline_rmse").first()
    finally:
        view.unpersist()
    return spark.createDataFrame([tuple(m)], "n_train bigint, n_valid bigint, rmse double, baseline_rmse double")


def order_risk_depth1(spark: SparkSession, root: str) -> DataFrame:
    """Exact depth-1 forest on order priority for the ``fulfilled`` label, fitted on every row.

    A missing priority is a category of its own (the indexer's extra
    bucket), so every row trains; one row per priority, the missing one
    included when it occurs.
    """
    view = order_risk_view(spark, root).select(
        "row_id", "o_orderpriority", F.when(F.col("fulfilled") == "Yes", 1).otherwise(0).alias("label")
    )
    vocab = vocabulary(view, ["o_orderpriority"])
    labels = collect_labels(vocab, ["o_orderpriority"])["o_orderpriority"]
    indexer = StringIndexerModel.from_labels(labels, inputCol="o_orderpriority", outputCol="k_Idx", handleInvalid="keep")
    vec = VectorAssembler(inputCols=["k_Idx"], outputCol="features")
    est = exact_forest(max_depth=1, max_bins=max(32, len(labels) + 1))
    model: PipelineModel = Pipeline(stages=[indexer, vec, est]).fit(view.sortWithinPartitions("row_id"))
    keys = view.select("o_orderpriority").distinct()
    return model.transform(keys).select(F.col("o_orderpriority").alias("k"), F.round("prediction", 6).alias("prediction"))


# -- DuckDB statements of the results above ----------------------------------

ORDER_RISK_SQL = """SELECT o_orderkey AS row_id, o_totalprice, c_acctbal, o_orderpriority, c_mktsegment, n_name,
       'Y' AS constant_flag,
       CASE WHEN o_orderstatus = 'F' THEN 'Yes' ELSE 'No' END AS fulfilled,
       CASE WHEN (o_orderpriority IN ('1-URGENT', '2-HIGH') AND c_acctbal < 3000)
              OR o_totalprice > 450000 THEN 'Yes' ELSE 'No' END AS at_risk
FROM orders
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey"""

ORDER_RISK_SPLITS_SQL = f"SELECT row_id, {split_expr('row_id')} AS split FROM ({ORDER_RISK_SQL})"

PRIORITY_BEST_CUT_SQL = f"""WITH order_risk AS ({ORDER_RISK_SQL}),
g AS (
  SELECT o_orderpriority AS k, count(*) AS n, sum((fulfilled = 'Yes')::INT) AS y
  FROM order_risk GROUP BY 1
), c AS (
  SELECT k, y / n AS m, sum(n) OVER w AS ln, sum(y) OVER w AS ly,
         sum(n) OVER () AS tn, sum(y) OVER () AS ty
  FROM g WINDOW w AS (ORDER BY y / n, k)
), b AS (
  SELECT * FROM c WHERE ln < tn
  ORDER BY ly * ly / ln + (ty - ly) * (ty - ly) / (tn - ln) DESC LIMIT 1
)
SELECT c.k, round(CASE WHEN c.m <= b.m THEN b.ly / b.ln
                       ELSE (b.ty - b.ly) / (b.tn - b.ln) END, 6) AS prediction
FROM c, b"""
