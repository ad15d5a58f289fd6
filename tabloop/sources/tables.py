"""Declared schemas of the project tables and a reader that applies them.

Reading with a declared schema skips inference, fixes the column types the jobs
rely on, and lets the parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PATIENT_MEASURES = [
    "age", "cholesterol", "heart_rate", "diabetes", "family_history", "smoking", "obesity",
    "alcohol_consumption", "exercise_hours_per_week", "diet", "previous_heart_problems",
    "medication_use", "stress_level", "sedentary_hours_per_day", "income", "bmi", "triglycerides",
    "physical_activity_days_per_week", "sleep_hours_per_day",
]

BULK_COLUMNS = [f"bulk_{i}" for i in range(1, 16)]

SCHEMAS: dict[str, T.StructType] = {
    "messages": _schema(
        ("bulk_campaign_id", _L), ("client_id", _L), ("message_id", _S), ("event", _S),
        ("channel", _S), ("date", _DATE), ("created_at", _TS)),
    "purchases": _schema(
        ("client_id", _L), ("quantity", _I), ("price", _D), ("category_ids", _S),
        ("date", _DATE), ("message_id", _S)),
    "buyer_target": _schema(("client_id", _L), ("target", _I)),
    "patients": _schema(
        ("id", _L), *[(c, _D) for c in PATIENT_MEASURES], ("heart_attack_risk", _I),
        ("blood_sugar", _D), ("ck_mb", _D), ("troponin", _D), ("gender", _S),
        ("systolic_blood_pressure", _D), ("diastolic_blood_pressure", _D)),
    "collisions": _schema(
        ("case_id", _S), ("county_city_location", _S), ("county_location", _S), ("distance", _D),
        ("direction", _S), ("intersection", _I), ("weather_1", _S), ("location_type", _S),
        ("collision_damage", _S), ("party_count", _I), ("primary_collision_factor", _S),
        ("pcf_violation_category", _S), ("type_of_collision", _S),
        ("motor_vehicle_involved_with", _S), ("road_surface", _S), ("road_condition_1", _S),
        ("lighting", _S), ("control_device", _S), ("collision_date", _DATE),
        ("collision_time", _S)),
    "parties": _schema(
        ("id", _L), ("case_id", _S), ("party_number", _I), ("party_type", _S), ("at_fault", _I),
        ("insurance_premium", _D), ("party_sobriety", _S), ("party_drug_physical", _S),
        ("cellphone_in_use", _I)),
    "vehicles": _schema(
        ("id", _L), ("case_id", _S), ("party_number", _I), ("vehicle_type", _S),
        ("vehicle_transmission", _S), ("vehicle_age", _I)),
    "arc_heating": _schema(
        ("heat_key", _L), ("arc_begin", _TS), ("arc_end", _TS), ("active_power", _D),
        ("reactive_power", _D)),
    "heat_temperatures": _schema(("heat_key", _L), ("measured_at", _TS), ("temperature", _D)),
    "bulk_additions": _schema(("heat_key", _L), *[(c, _D) for c in BULK_COLUMNS]),
    "taxi_orders": _schema(("zone_id", _I), ("ts", _TS), ("num_orders", _I)),
    "wells": _schema(
        ("region", _I), ("id", _S), ("f0", _D), ("f1", _D), ("f2", _D), ("product", _D)),
    "documents": _schema(
        ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
    "labels": _schema(("doc_id", _L), ("quality", _I), ("toxic", _I)),
    "embeddings": _schema(
        ("vec_id", _L), ("embedding", T.ArrayType(T.FloatType(), True)), ("label", _I)),
}

PROJECT_TABLES = [
    "messages", "purchases", "buyer_target", "patients", "collisions", "parties", "vehicles",
    "arc_heating", "heat_temperatures", "bulk_additions", "taxi_orders", "wells",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema (inferred if undeclared)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def register_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register tables of ``data_dir`` as temporary views under their own names."""
    names = names or PROJECT_TABLES
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names
