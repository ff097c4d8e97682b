"""From stored scores to decisions: can a model be trusted, and at which threshold?

Jobs over ``predictions``: calibrated probabilities, the cheapest approval
threshold, equal treatment of groups of applicants, and the records that a new
model would decide differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelcraft.functions.labels import threshold_class
from labelcraft.operators.calibration import calibrated, fit_isotonic
from labelcraft.operators.metrics import score_counts
from labelcraft.operators.running import running_sums
from labelcraft.plans.scores import predictions, scored_rows
from labelcraft.session import read_table

VERSION = ["model_name", "role", "model_version"]
CREDIT_MODELS = ["credit_forest", "credit_boosted"]


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """``prediction_id, probability, calibrated`` of every test score.

    Each model version has its own rising curve, fitted on its labelled
    validation scores; a version without any gives null.
    """
    rows = predictions(spark, data_dir).where(F.col("probability").isNotNull())
    steps = fit_isotonic(rows.where(F.col("dataset") == "validation"), VERSION, "label", "probability")
    test = rows.where(F.col("dataset") == "test").select("prediction_id", *VERSION, "probability")
    return calibrated(test, steps, VERSION, "probability").select("prediction_id", "probability", "calibrated")


def credit_approval_cutoff(spark: SparkSession, data_dir: str, bad_approved: int = 5, good_refused: int = 1) -> DataFrame:
    """The threshold with the lowest cost on the validation scores of each credit
    model version, and what it costs on test scores compared with 0.5.

    Approving a bad customer costs ``bad_approved``, refusing a good one
    ``good_refused``. Candidates are 0 and all validation scores; the lowest of
    equally cheap ones is taken.
    """
    rows = scored_rows(spark, data_dir).where(F.col("model_name").isin(CREDIT_MODELS))
    validation = rows.where(F.col("dataset") == "validation").select(*VERSION, "label", "probability")
    zero = validation.select(*VERSION).distinct().select(*VERSION, F.lit(None).cast("double").alias("label"), F.lit(0.0).alias("probability"))
    counts = running_sums(score_counts(validation.unionByName(zero), VERSION, "label", "probability"), VERSION, "s", ["pos", "neg"])
    # Cost of each cutoff, less what refusing nobody costs, which is the same for all of a version.
    cost = good_refused * F.col("pos_through") - bad_approved * F.col("neg_through")
    best = counts.groupBy(*VERSION).agg(F.min(F.struct(cost.alias("cost"), F.col("s"))).alias("best"), F.sum("neg").alias("bad"))
    best = best.select(*VERSION, F.col("best.s").alias("cutoff"), (F.col("best.cost") + bad_approved * F.col("bad")).alias("validation_cost"))

    def cost_at(limit):
        approved, label = F.col("probability") > limit, F.col("label").cast("int")
        price = F.when(approved & (label == 0), bad_approved).when(~approved & (label == 1), good_refused).otherwise(0)
        return F.coalesce(F.sum(F.when(F.col("probability").isNotNull(), price)), F.lit(0)).cast("long")

    test = rows.where(F.col("dataset") == "test").select(*VERSION, "label", "probability")
    return (
        best.join(test, VERSION, "left")
        .groupBy(*VERSION, "cutoff", "validation_cost")
        .agg(F.count("probability").alias("test_rows"), cost_at(F.col("cutoff")).alias("test_cost"), cost_at(0.5).alias("test_cost_at_half"))
    )


def credit_decision_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approvals of the credit models by sex and marital status, foreign status
    and decade of age: ``rows`` and the shares approved of all, of good and of
    bad customers. Unknown values are a group of their own.

    Test scores are joined once with the stored applications; each row then
    counts under all three attributes in one aggregation.
    """
    rows = scored_rows(spark, data_dir).where((F.col("dataset") == "test") & F.col("model_name").isin(CREDIT_MODELS))
    applications = read_table(spark, data_dir, "credit_applications").select("application_id", "sexMarried", "foreign", "age").distinct()
    groups = {"sexMarried": F.col("sexMarried"), "foreign": F.col("foreign"), "age": F.floor(F.col("age") / 10) * 10}
    pairs = F.array(*[F.struct(F.lit(name).alias("attribute"), value.cast("int").alias("value")) for name, value in groups.items()])
    joined = rows.join(applications, F.col("record_id") == F.col("application_id"))
    long = joined.select("model_name", "role", "label", (F.col("probability") > 0.5).cast("int").alias("approved"), F.inline(pairs))
    return long.groupBy("model_name", "role", "attribute", "value").agg(
        F.count("*").alias("rows"),
        F.avg("approved").alias("approved_share"),
        F.avg(F.when(F.col("label") == 1, F.col("approved"))).alias("good_approved_share"),
        F.avg(F.when(F.col("label") == 0, F.col("approved"))).alias("bad_approved_share"),
    )


def promotion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that the challenger of a model decides differently from the saved
    one, with both probabilities and classes.

    The score of the highest version counts, then the latest, then the one with
    the largest id. One aggregation finds both roles' scores of a record.
    """
    rows = predictions(spark, data_dir).where(F.col("probability").isNotNull())
    newest = F.struct("model_version", "scored_at", "prediction_id", "probability")
    both = rows.groupBy("model_name", "record_id").agg(
        *[F.max(F.when(F.col("role") == role, newest))["probability"].alias(f"{role}_probability") for role in ("saved", "challenger")]
    )
    classes = [threshold_class(f"{role}_probability").alias(f"{role}_class") for role in ("saved", "challenger")]
    return both.select("*", *classes).where("saved_class <> challenger_class")


# ------------------------------------------------------- expected results
# DuckDB statements over the input tables (as views under their own names)
# that state the exact result of the jobs above; the tests compare them.

# A rising curve fitted by least squares has, at each score, the largest over
# all starts at or below it of the smallest mean up to an end at or above it.
ISOTONIC_CALIBRATION_SQL = """
WITH v AS (SELECT model_name, role, model_version, probability AS p, sum(label) AS y, count(*) AS n FROM predictions
           WHERE dataset = 'validation' AND label IS NOT NULL AND probability IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(y) OVER w AS ys, sum(n) OVER w AS ns FROM v
      WINDOW w AS (PARTITION BY model_name, role, model_version ORDER BY p)),
means AS (SELECT a.model_name, a.role, a.model_version, a.p AS first, b.p AS last,
                 (b.ys - a.ys + a.y) / (b.ns - a.ns + a.n) AS mean
          FROM c a JOIN c b ON a.model_name = b.model_name AND a.role = b.role AND a.model_version = b.model_version AND a.p <= b.p),
lowest AS (SELECT *, min(mean) OVER (PARTITION BY model_name, role, model_version, first ORDER BY last
                                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS low FROM means),
f AS (SELECT model_name, role, model_version, last AS p, max(low) AS value FROM lowest GROUP BY ALL),
t AS (SELECT * FROM predictions WHERE dataset = 'test' AND probability IS NOT NULL),
below AS (SELECT t.prediction_id, f.p, f.value FROM t ASOF JOIN f ON t.model_name = f.model_name AND t.role = f.role
          AND t.model_version = f.model_version AND t.probability >= f.p),
above AS (SELECT t.prediction_id, f.p, f.value FROM t ASOF JOIN f ON t.model_name = f.model_name AND t.role = f.role
          AND t.model_version = f.model_version AND t.probability <= f.p)
SELECT t.prediction_id, t.probability,
       CASE WHEN b.p IS NULL THEN a.value WHEN a.p IS NULL OR a.p = b.p THEN b.value
            ELSE b.value + (t.probability - b.p) / (a.p - b.p) * (a.value - b.value) END AS calibrated
FROM t LEFT JOIN below b USING (prediction_id) LEFT JOIN above a USING (prediction_id)
"""

CHEAPEST_CUTOFF_SQL = """
WITH s AS (SELECT * FROM predictions WHERE model_name IN ('credit_forest', 'credit_boosted')
           AND label IS NOT NULL AND probability IS NOT NULL),
v AS (SELECT * FROM s WHERE dataset = 'validation'),
c AS (SELECT DISTINCT model_name, role, model_version, probability AS cutoff FROM v
      UNION SELECT DISTINCT model_name, role, model_version, 0.0 FROM v),
costs AS (SELECT c.*, sum(CASE WHEN probability > cutoff AND label = 0 THEN 5 WHEN probability <= cutoff AND label = 1 THEN 1 ELSE 0 END) AS cost
          FROM c JOIN v USING (model_name, role, model_version) GROUP BY ALL),
best AS (SELECT model_name, role, model_version, arg_min(cutoff, (cost, cutoff)) AS cutoff, min(cost) AS validation_cost FROM costs GROUP BY ALL),
t AS (SELECT * FROM s WHERE dataset = 'test')
SELECT b.model_name, b.role, b.model_version, b.cutoff, CAST(b.validation_cost AS BIGINT) AS validation_cost, count(t.label) AS test_rows,
       CAST(sum(CASE WHEN probability > cutoff AND label = 0 THEN 5 WHEN probability <= cutoff AND label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS test_cost,
       CAST(sum(CASE WHEN probability > 0.5 AND label = 0 THEN 5 WHEN probability <= 0.5 AND label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS test_cost_at_half
FROM best b LEFT JOIN t USING (model_name, role, model_version) GROUP BY ALL
"""

GROUP_APPROVALS_SQL = """
WITH j AS (SELECT p.*, a.* FROM predictions p JOIN (SELECT DISTINCT * FROM credit_applications) a ON p.record_id = a.application_id
           WHERE dataset = 'test' AND label IS NOT NULL AND probability IS NOT NULL AND model_name IN ('credit_forest', 'credit_boosted')),
g AS (SELECT *, 'sexMarried' AS attribute, "sexMarried" AS value FROM j
      UNION ALL SELECT *, 'foreign', "foreign" FROM j UNION ALL SELECT *, 'age', CAST(floor(age / 10) * 10 AS INTEGER) FROM j)
SELECT model_name, role, attribute, value, count(*) AS rows, avg(CAST(probability > 0.5 AS INT)) AS approved_share,
       avg(CAST(probability > 0.5 AS INT)) FILTER (label = 1) AS good_approved_share,
       avg(CAST(probability > 0.5 AS INT)) FILTER (label = 0) AS bad_approved_share
FROM g GROUP BY ALL
"""

CHANGED_DECISIONS_SQL = """
WITH n AS (SELECT *, CAST(probability > 0.5 AS INT) AS class FROM predictions WHERE probability IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY model_name, record_id, role ORDER BY model_version DESC, scored_at DESC, prediction_id DESC) = 1)
SELECT s.model_name, s.record_id, s.probability AS saved_probability, c.probability AS challenger_probability,
       s.class AS saved_class, c.class AS challenger_class
FROM n s JOIN n c ON s.model_name = c.model_name AND s.record_id = c.record_id AND s.role = 'saved' AND c.role = 'challenger' AND s.class <> c.class
"""
