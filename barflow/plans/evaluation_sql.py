"""DuckDB SQL for the exact evaluation reports."""

from barflow.plans.inputs_sql import DIRECTION_NAMES, histogram, format_each, query


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


# Parquet statistics ignore NaN, so DuckDB may optimize away a range filter that only NaN would fail.
_IS_PROBABILITY = "{0} BETWEEN 0 AND 1 AND NOT isnan({0})"

PREDICTIONS = f"""
all_calls AS (
    SELECT DISTINCT *, list_max(probs) AS confidence, list_position(probs, list_max(probs)) - 1 AS predicted
    FROM direction_scores WHERE len(probs) = 3 AND {format_each(_IS_PROBABILITY.format("probs[{0}]"), (1, 2, 3), " AND ")}),
calls AS (SELECT *, (label = predicted)::INT AS hit FROM all_calls WHERE label IN (0, 1, 2))"""

_CLASS_COUNTS = f"""{PREDICTIONS},
classes AS (
    SELECT model, {DIRECTION_NAMES}[code + 1] AS direction, count(*) AS total, count(*) FILTER (label = code) AS actual,
        count(*) FILTER (predicted = code) AS called, count(*) FILTER (label = code AND predicted = code) AS correct
    FROM (SELECT *, unnest([0, 1, 2]) AS code FROM calls) GROUP BY model, code)"""

DIRECTION_CONFUSION = query(
    PREDICTIONS,
    f"""SELECT model, {DIRECTION_NAMES}[cell // 3 + 1] AS actual_direction,
        {DIRECTION_NAMES}[cell % 3 + 1] AS predicted_direction,
        count(*) FILTER (3 * label + predicted = cell) AS row_count
    FROM (SELECT *, unnest(range(9)) AS cell FROM calls) GROUP BY model, cell""",
)

_MATRIX_CELL = (
    "max(row_count) FILTER (lower(predicted_direction) = '{0}') AS predicted_{0}"
)
DIRECTION_CONFUSION_MATRIX = f"""
    SELECT model, actual_direction, {format_each(_MATRIX_CELL, ("down", "sideways", "up"))}
    FROM ({DIRECTION_CONFUSION}) GROUP BY ALL"""

DIRECTION_CLASS_REPORT = query(
    _CLASS_COUNTS,
    f"""figures AS (
        SELECT model, direction AS entry, {_safe_divide("correct", "called")} AS p, {_safe_divide("correct", "actual")} AS r,
            {_safe_divide("2 * p * r", "p + r")} AS f, actual, sum(correct) OVER (PARTITION BY model) / total AS accuracy
        FROM classes WHERE actual + called > 0)""",
    f"""SELECT model, entry, p AS "precision", r AS recall, f AS f1, actual AS support, accuracy FROM figures
    UNION ALL
    SELECT model, 'macro_avg', avg(p), avg(r), avg(f), sum(actual)::BIGINT, max(accuracy) FROM figures GROUP BY model
    UNION ALL
    SELECT model, 'weighted_avg', {format_each("sum({} * actual) / sum(actual)", "prf")}, sum(actual)::BIGINT, max(accuracy)
    FROM figures GROUP BY model""",
)

CLASS_HIT_RATES = query(
    _CLASS_COUNTS,
    f"""SELECT model, direction, actual AS actual_rows, 100 * actual / total AS actual_pct, correct AS correct_rows,
        actual - correct AS incorrect_rows, {_safe_divide("100 * correct", "actual")} AS hit_pct,
        called > 0 AS ever_predicted, actual + called = 0 AS missing
    FROM classes""",
)

SIGNAL_ACCURACY = query(
    _CLASS_COUNTS,
    """SELECT model, direction, called AS signal_rows, called / total AS share, correct / nullif(called, 0) AS hit_rate
    FROM classes""",
)

CONFIDENCE_REPORT = query(
    PREDICTIONS,
    """SELECT model, cut_pct, count(*) FILTER (confidence > cut_pct / 100) AS confident_rows,
        confident_rows / count(*) AS coverage, avg(hit) FILTER (confidence > cut_pct / 100) AS accuracy
    FROM (SELECT *, unnest([50, 60, 70]) AS cut_pct FROM calls) GROUP BY model, cut_pct HAVING confident_rows > 0""",
)

CONFIDENT_SIGNALS = query(
    PREDICTIONS,
    f"""SELECT score_id, model, symbol, ts, close, {DIRECTION_NAMES}[predicted + 1] AS predicted_direction, confidence,
        probs[1] AS prob_down, probs[2] AS prob_sideways, probs[3] AS prob_up,
        CASE WHEN label IN (0, 1, 2) THEN {DIRECTION_NAMES}[label + 1] END AS actual_direction,
        predicted_direction = actual_direction AS is_hit
    FROM all_calls WHERE predicted <> 1 AND confidence > 0.6::DOUBLE""",
)

FOLD_SCORE_SUMMARY = query(
    PREDICTIONS,
    "folds AS (SELECT model, fold, count(*) AS n, avg(hit) AS accuracy FROM calls WHERE fold IS NOT NULL GROUP BY ALL)",
    """SELECT model, count(fold)::INT AS folds, coalesce(sum(n), 0)::BIGINT AS test_rows,
        avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy
    FROM (SELECT DISTINCT model FROM calls) LEFT JOIN folds USING (model) GROUP BY model""",
)

REGRESSION_METRICS = """
    SELECT model, count(*) AS row_count, avg(pow(label - prediction, 2)) AS mse,
        CASE WHEN count(*) = 1 THEN NULL WHEN min(label) = max(label) THEN bool_and(label = prediction)::INT
            ELSE 1 - mse / var_pop(label) END AS r2
    FROM regression_scores WHERE isfinite(label) AND isfinite(prediction) GROUP BY model"""

_SCORES = f"""scores AS (
    SELECT *, label - score AS residual FROM binary_scores
    WHERE label IN (0, 1) AND {_IS_PROBABILITY.format("score")})"""


def _confusion_counts(predicted_positive: str) -> str:
    return f"""count(*) FILTER ({predicted_positive} AND label = 1) AS tp, count(*) FILTER ({predicted_positive} AND label = 0) AS fp,
        count(*) FILTER (NOT {predicted_positive} AND label = 0) AS tn, count(*) FILTER (NOT {predicted_positive} AND label = 1) AS fn"""


BINARY_METRICS = query(
    _SCORES,
    f"""SELECT model, {_confusion_counts("score > 0.5")}, (tp + tn) / count(*) AS accuracy,
        {_safe_divide("tp", "tp + fp")} AS "precision",
        {_safe_divide("tp", "tp + fn")} AS recall, {_safe_divide("tn", "tn + fp")} AS specificity,
        {_safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1, avg(-ln(CASE label WHEN 1 THEN p ELSE 1 - p END)) AS log_loss
    FROM (SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM scores) GROUP BY model""",
)

_CURVE_POINTS = f"""{_SCORES},
totals AS (SELECT model, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives
    FROM scores GROUP BY model),
points AS (
    SELECT DISTINCT model, dense_rank() OVER w AS point_no, score AS threshold,
        count(*) FILTER (label = 1) OVER w AS tp, count(*) FILTER (label = 0) OVER w AS fp
    FROM scores WINDOW w AS (PARTITION BY model ORDER BY score DESC)
    UNION ALL
    SELECT model, 0, NULL, 0, 0 FROM totals)"""

ROC_POINTS = query(
    _CURVE_POINTS,
    f"""SELECT points.*, {_safe_divide("tp", "positives")} AS tpr, {_safe_divide("fp", "negatives")} AS fpr
    FROM points JOIN totals USING (model)""",
)

PRECISION_RECALL_POINTS = query(
    _CURVE_POINTS,
    f"""SELECT model, point_no, threshold, CASE WHEN point_no = 0 THEN 1 ELSE tp / (tp + fp) END AS "precision",
        {_safe_divide("tp", "positives")} AS recall, positives / (positives + negatives) AS baseline
    FROM points JOIN totals USING (model)""",
)

RANKING_AREAS = query(
    _SCORES,
    """ranked AS (
        SELECT *, avg(label) OVER (PARTITION BY model ORDER BY score DESC) AS precision_so_far,
            count(*) FILTER (label = 0) OVER (PARTITION BY model ORDER BY score)
                - count(*) FILTER (label = 0) OVER (PARTITION BY model, score) / 2 AS negatives_beaten
        FROM scores)""",
    """SELECT model, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        avg(negatives_beaten) FILTER (label = 1) / nullif(negatives, 0) AS roc_auc,
        coalesce(avg(precision_so_far) FILTER (label = 1), 0) AS average_precision
    FROM ranked GROUP BY model""",
)

CALIBRATION_BINS = query(
    _SCORES,
    """SELECT model, len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE < score])::INT AS bin, count(*) AS row_count,
        avg(score) AS mean_score, avg(label) AS positive_rate
    FROM scores GROUP BY model, bin""",
)

THRESHOLD_SWEEP = query(
    _SCORES,
    f"""cells AS (
        SELECT model, step, threshold, {_confusion_counts("score >= threshold")}
        FROM (SELECT *, step * 0.01::DOUBLE AS threshold FROM (SELECT *, unnest(range(101))::INT AS step FROM scores))
        GROUP BY ALL),
    rates AS (
        SELECT model, step, threshold, divides * {_safe_divide("tp", "tp + fp")} AS "precision",
            divides * {_safe_divide("tp", "tp + fn")} AS recall, divides * {_safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1,
            divides * (tp + tn) / (tp + fp + tn + fn) AS accuracy
        FROM (SELECT *, (tp + fp > 0 AND tn + fn > 0)::INT AS divides FROM cells))""",
    "SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, step) = 1 AS is_best FROM rates",
)

BEST_THRESHOLDS = f"SELECT * EXCLUDE (is_best) FROM ({THRESHOLD_SWEEP}) WHERE is_best"

RESIDUAL_SEQUENCE = query(
    _SCORES,
    """numbered AS (
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY row_id) - 1 AS i,
            count(*) OVER (PARTITION BY model) AS n
        FROM scores)""",
    """SELECT model, (i * 20 // n)::INT AS stretch, count(*) AS row_count,
        avg(residual) AS mean_residual, stddev_pop(residual) AS std_residual
    FROM numbered GROUP BY model, stretch""",
)

RESIDUAL_HISTOGRAM = query(
    _SCORES, histogram("scores", "model", "residual", 30, "row_count")
)

RESIDUALS_BY_SCORE = query(
    _SCORES,
    """spans AS (
    SELECT model, min(score) - (min(score) = max(score))::INT * 0.5 AS lo,
        max(score) + (min(score) = max(score))::INT * 0.5 AS hi
    FROM scores GROUP BY model)""",
    """binned AS (
    SELECT *, least(floor((score - lo) / (hi - lo) * 30), 29)::INT AS bin FROM scores JOIN spans USING (model))""",
    """SELECT model, bin, label, lo + bin * (hi - lo) / 30 AS bin_low, lo + (bin + 1) * (hi - lo) / 30 AS bin_high,
        count(*) AS row_count, avg(residual) AS mean_residual, min(residual) AS min_residual,
        max(residual) AS max_residual
    FROM binned GROUP BY model, bin, label, lo, hi""",
)
