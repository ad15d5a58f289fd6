"""Heart-attack risk jobs: validation against the scoring schema, cleaning and
derived features, scaling, missing-value reports and score diagnostics.

Every patient row is independent, so these are narrow transformations plus a
few one-pass aggregates; nothing is sized by more than the column count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.ml.stages import RobustMinMaxScaler
from tabloop.operators.clean import strip_ws
from tabloop.operators.metrics import choose_threshold, confusion_report, roc_curve, threshold_sweep
from tabloop.operators.profile import co_missing, missing_report
from tabloop.session import shared_path
from tabloop.sources.store import input_fingerprint, materialize
from tabloop.sources.tables import SCHEMAS, read_table, table_path

DOUBLE_COLUMNS = [f.name for f in SCHEMAS["patients"].fields if f.dataType.simpleString() == "double"]

# Accepted gender spellings after trimming and lower-casing.
GENDERS = ["male", "female", "1.0", "0.0"]

# Lifestyle answers that go missing together.
LIFESTYLE = ["diabetes", "family_history", "smoking", "obesity", "alcohol_consumption", "previous_heart_problems",
             "medication_use", "stress_level", "physical_activity_days_per_week"]

# Columns that are scaled: measured doubles except lab markers and ordinal answers.
SCALED = [c for c in DOUBLE_COLUMNS
          if c not in ("ck_mb", "troponin", "diet", "stress_level", "physical_activity_days_per_week")]

LABEL = "heart_attack_risk"


# --------------------------------------------------------------------------- validation

def violations(df: DataFrame) -> Column:
    """Names of broken rules, ascending; null values never break a rule."""
    checks = [F.when(F.col("id") < 0, F.lit("id")),
              F.when(~F.lower(strip_ws("gender")).isin(GENDERS), F.lit("gender")),
              F.when(~F.col("diet").between(0, 15), F.lit("diet")),
              F.when(~F.col(LABEL).isin(0, 1), F.lit(LABEL))]
    checks += [F.when(~F.col(c).between(0, 1), F.lit(c)) for c in DOUBLE_COLUMNS if c != "diet"]
    return F.array_sort(F.array_compact(F.array(*checks)))


def validate(df: DataFrame) -> DataFrame:
    """Add ``violations`` and ``is_valid`` to every row."""
    return df.withColumn("violations", violations(df)).withColumn("is_valid", F.size("violations") == 0)


def split_valid(checked: DataFrame, clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Store the valid rows of ``checked`` at ``clean_path`` and the rejected ones, with violations, at ``quarantine_path``."""
    spark = checked.sparkSession
    return (materialize(spark, lambda: checked.filter("is_valid").drop("violations", "is_valid"), clean_path),
            materialize(spark, lambda: checked.filter("not is_valid").drop("is_valid"), quarantine_path))


def patient_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per patient. The checked rows are stored once per set of input files, and from them a table of valid
    patients and one of rejected patients with their violations."""
    folder = shared_path(spark, "patients", input_fingerprint(spark, [table_path(data_dir, "patients")]))
    checked = materialize(spark, lambda: validate(read_table(spark, data_dir, "patients")), f"{folder}/checked")
    split_valid(checked, f"{folder}/clean", f"{folder}/quarantine")
    return checked.select("id", "is_valid", "violations")


def _validation_sql() -> str:
    checks = ["case when id < 0 then 'id' end",
              "case when lower(trim(gender, ' \t\n\r')) not in ('male', 'female', '1.0', '0.0') then 'gender' end",
              "case when diet not between 0 and 15 then 'diet' end",
              "case when heart_attack_risk not in (0, 1) then 'heart_attack_risk' end"]
    checks += [f"case when {c} not between 0 and 1 then '{c}' end" for c in DOUBLE_COLUMNS if c != "diet"]
    return ("select id, len(v) = 0 as is_valid, v as violations from (select id, "
            "list_sort(list_filter([" + ", ".join(checks) + "], lambda x: x is not null)) as v from patients)")


PATIENT_VALIDATION_SQL = _validation_sql()


# --------------------------------------------------------------------------- features

def normalize_gender(col: Column) -> Column:
    g = F.lower(strip_ws(col))
    return F.when(g.isNull(), F.lit("-1")).when(g == "1.0", "male").when(g == "0.0", "female").otherwise(g)


def derived_features(df: DataFrame) -> DataFrame:
    """Nulls to -1, gender normalised, and the seven blood-pressure and lifestyle features."""
    filled = df.withColumns({c: F.coalesce(F.col(c), F.lit(-1.0)) for c in DOUBLE_COLUMNS})
    sys_, dia = F.col("systolic_blood_pressure"), F.col("diastolic_blood_pressure")
    return filled.withColumns({
        "gender": normalize_gender(F.col("gender")),
        "pulse_pressure": sys_ - dia,
        "bp_ratio": F.try_divide(sys_, dia + 0.000001),
        "chol_trig_ratio": F.try_divide(F.col("cholesterol"), F.col("triglycerides") + 0.000001),
        "obesity_exercise_interaction": F.col("obesity") * F.col("exercise_hours_per_week"),
        "age_smoking_interaction": F.col("age") * F.col("smoking"),
        "stress_sedentary_ratio": F.try_divide(F.col("stress_level"), F.col("sedentary_hours_per_day") + 1),
        "bp_mean": (sys_ + dia) / 2,
    })


DERIVED = ["pulse_pressure", "bp_ratio", "chol_trig_ratio", "obesity_exercise_interaction", "age_smoking_interaction",
           "stress_sedentary_ratio", "bp_mean"]


def patient_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived_features(read_table(spark, data_dir, "patients")).select("id", "gender", *DERIVED)


PATIENT_DERIVED_FEATURES_SQL = """
with f as (select id, gender, """ + ", ".join(f"coalesce({c}, -1.0) as {c}" for c in DOUBLE_COLUMNS) + """ from patients),
g as (select *, lower(trim(gender, ' \t\n\r')) as g from f)
select id, case when g is null then '-1' when g = '1.0' then 'male' when g = '0.0' then 'female' else g end as gender,
  systolic_blood_pressure - diastolic_blood_pressure as pulse_pressure,
  systolic_blood_pressure / nullif(diastolic_blood_pressure + 0.000001, 0) as bp_ratio,
  cholesterol / nullif(triglycerides + 0.000001, 0) as chol_trig_ratio,
  obesity * exercise_hours_per_week as obesity_exercise_interaction,
  age * smoking as age_smoking_interaction,
  stress_level / nullif(sedentary_hours_per_day + 1, 0) as stress_sedentary_ratio,
  (systolic_blood_pressure + diastolic_blood_pressure) / 2 as bp_mean
from g
"""


def patient_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust then min-max scaling fitted on labelled rows, in long form."""
    patients = read_table(spark, data_dir, "patients")
    filled = patients.withColumns({c: F.coalesce(F.col(c), F.lit(-1.0)) for c in DOUBLE_COLUMNS})
    scaler = RobustMinMaxScaler(inputCols=SCALED, outputCols=[f"_s_{c}" for c in SCALED],
                                fitFilter=f"{LABEL} is not null")
    scaled = scaler.fit(filled).transform(filled)
    return scaled.select("id", *[F.col(f"_s_{c}").alias(c) for c in SCALED]) \
        .unpivot("id", SCALED, "feature", "value")


def _scaling_sql() -> str:
    parts = []
    for c in SCALED:
        parts.append(f"""select id, '{c}' as feature, least(greatest(case when s.hi = s.lo then 0.0
            else ((x - s.med) / s.iqr - s.lo) / (s.hi - s.lo) end, 0.0), 1.0) as value
        from (select id, coalesce({c}, -1.0) as x from patients) p,
        (select med, iqr, (mn - med) / iqr as lo, (mx - med) / iqr as hi from (
           select quantile_cont(x, 0.5) as med,
                  coalesce(nullif(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 0), 1.0) as iqr,
                  min(x) as mn, max(x) as mx
           from (select coalesce({c}, -1.0) as x from patients where heart_attack_risk is not null))) s""")
    return " union all ".join(parts)


PATIENT_FEATURE_SCALING_SQL = _scaling_sql()


# --------------------------------------------------------------------------- missing values

def patient_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_report(read_table(spark, data_dir, "patients"))


PATIENT_MISSING_REPORT_SQL = " union all ".join(
    f"select '{f.name}' as column_name, count(*) filter (where {f.name} is null) as missing, "
    f"count(*) filter (where {f.name} is null) / count(*) as missing_share from patients"
    for f in SCHEMAS["patients"].fields)


def patient_co_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_missing(read_table(spark, data_dir, "patients"), LIFESTYLE)


PATIENT_CO_MISSING_SQL = "select pattern, count(*) as rows, pattern = '" + "1" * len(LIFESTYLE) + \
    "' as all_missing from (select " + " || ".join(
        f"case when {c} is null then '1' else '0' end" for c in LIFESTYLE) + " as pattern from patients) group by 1"


# --------------------------------------------------------------------------- troponin as a single-marker score

def troponin_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled patients with troponin as their risk score: how well the lab
    marker alone separates the classes."""
    p = read_table(spark, data_dir, "patients")
    return p.filter(F.col("troponin").isNotNull() & F.col(LABEL).isNotNull()) \
        .select("id", F.col(LABEL).alias("label"), F.col("troponin").alias("probability"))


def risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_sweep(troponin_scores(spark, data_dir), "label", "probability")


_SCORES_CTE = """
with s as (select id, heart_attack_risk as label, troponin as probability from patients
           where troponin is not null and heart_attack_risk is not null),
t as (select (10 + i) / 100 as threshold from range(0, 80) r(i))
"""

RISK_THRESHOLD_SWEEP_SQL = _SCORES_CTE + """,
c as (select threshold,
  count(*) filter (where label = 1 and probability >= threshold) as tp,
  count(*) filter (where label <> 1 and probability >= threshold) as fp,
  count(*) filter (where label <> 1 and probability < threshold) as tn,
  count(*) filter (where label = 1 and probability < threshold) as fn
  from t, s group by threshold)
select threshold, tp, fp, tn, fn,
  coalesce(tp / nullif(tp + fp, 0), 0.0) as precision, coalesce(tp / nullif(tp + fn, 0), 0.0) as recall,
  coalesce(5 * (coalesce(tp / nullif(tp + fp, 0), 0.0)) * (coalesce(tp / nullif(tp + fn, 0), 0.0))
    / nullif(4 * coalesce(tp / nullif(tp + fp, 0), 0.0) + coalesce(tp / nullif(tp + fn, 0), 0.0), 0), 0.0) as f2
from c
"""


def risk_threshold_choice(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    scores = troponin_scores(spark, data_dir).filter(F.col("id") >= 0) \
        .withColumn("fold", (F.col("id") % folds).cast("int"))
    chosen = choose_threshold(threshold_sweep(scores, "label", "probability", by=["fold"]), ["fold"])
    mean = chosen.select(F.avg("threshold")).scalar()
    return chosen.select("fold", "threshold", mean.alias("mean_threshold"))


RISK_THRESHOLD_CHOICE_SQL = _SCORES_CTE + """,
f as (select (id % 5)::integer as fold, * from s where id >= 0),
c as (select fold, threshold,
  count(*) filter (where label = 1 and probability >= threshold) as tp,
  count(*) filter (where label <> 1 and probability >= threshold) as fp,
  count(*) filter (where label = 1 and probability < threshold) as fn
  from t, f group by fold, threshold),
m as (select *, coalesce(tp / nullif(tp + fp, 0), 0.0) as p, coalesce(tp / nullif(tp + fn, 0), 0.0) as r from c),
q as (select *, coalesce(5 * p * r / nullif(4 * p + r, 0), 0.0) as f2 from m),
ch as (select fold, coalesce(arg_min(threshold, (fp, -f2, threshold)) filter (where p >= 0.9), 0.5) as threshold
       from q group by fold)
select fold, threshold, avg(threshold) over () as mean_threshold from ch
"""


def risk_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_curve(troponin_scores(spark, data_dir), "label", "probability")


RISK_ROC_CURVE_SQL = _SCORES_CTE + """,
c as (select probability as s, count(*) filter (where label = 1) as pos, count(*) filter (where label <> 1) as neg
      from s group by 1),
cum as (select s, pos, neg, sum(pos) over (order by s desc) as tp, sum(neg) over (order by s desc) as fp from c),
tot as (select sum(pos) as P, sum(neg) as N from c)
select s as threshold, fp / nullif(N, 0) as fpr, tp / nullif(P, 0) as tpr,
  (select sum(neg * (tp - pos / 2.0)) from cum) / nullif(P * N, 0) as auc
from cum, tot
"""


def risk_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    s = troponin_scores(spark, data_dir).withColumn("prediction", (F.col("probability") >= 0.1).cast("int"))
    return confusion_report(s, "label", "prediction")


RISK_CLASSIFICATION_REPORT_SQL = """
with s as (select heart_attack_risk as y, (troponin >= 0.1)::integer as p from patients
           where troponin is not null and heart_attack_risk is not null),
c as (select count(*) filter (where y = 1 and p = 1) as tp, count(*) filter (where y <> 1 and p = 1) as fp,
             count(*) filter (where y <> 1 and p <> 1) as tn, count(*) filter (where y = 1 and p <> 1) as fn from s),
m as (select *, coalesce(tp / nullif(tp + fp, 0), 0.0) as pr, coalesce(tp / nullif(tp + fn, 0), 0.0) as re,
             coalesce(tn / nullif(tn + fp, 0), 0.0) as sp from c)
select tp, fp, tn, fn, coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0.0) as accuracy,
  (re + sp) / 2 as balanced_accuracy, pr as precision, re as recall,
  coalesce(2 * pr * re / nullif(pr + re, 0), 0.0) as f1, coalesce(5 * pr * re / nullif(4 * pr + re, 0), 0.0) as f2
from m
"""
