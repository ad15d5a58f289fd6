"""Loan default rates by income band, family and purpose, after filling incomes and dropping faulty and repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.functions.features import keyword_category
from tabloop.operators.impute import fill_group_median
from tabloop.sources.tables import read_table

FAULTY_CHILDREN = (-1, 20)
# The highest income of each band; more is A.
INCOME_BANDS = [(30_000, "E"), (50_000, "D"), (200_000, "C"), (1_000_000, "B")]
# What a purpose contains, and its category.
PURPOSES = [("автом", "операции с автомобилем"), ("жил", "операции с недвижимостью"), ("недвиж", "операции с недвижимостью"),
            ("свад", "проведение свадьбы"), ("образов", "получение образования")]
NO_PURPOSE = "нет категории"


def clean_borrowers(borrowers: DataFrame) -> DataFrame:
    """Missing incomes filled with the median of the kind of employment, in whole numbers; each row once, however its
    education is spelt."""
    filled = fill_group_median(borrowers, "total_income", ["income_type"]).where(~F.coalesce(F.col("children").isin(*FAULTY_CHILDREN), F.lit(False)))
    return filled.withColumns({"total_income": F.col("total_income").cast("bigint"), "education": F.lower("education")}).select(borrowers.columns).distinct()


def default_rates(rows: DataFrame, *by: str | Column) -> DataFrame:
    """Borrowers, those with an overdue loan, and their share in percent, rounded half to even."""
    found = rows.groupBy(*by).agg(F.count("*").alias("borrowers"), F.count_if(F.col("debt") == 1).alias("defaults"))
    return found.withColumn("default_rate", F.bround(F.col("defaults") / F.col("borrowers"), 3) * 100)


_CLEAN_SQL = """
with filled as (select * replace (coalesce(total_income, median(total_income) over (partition by income_type)) as total_income) from borrowers),
clean as (select distinct * replace (trunc(total_income)::bigint as total_income, lower(education) as education) from filled where coalesce(children not in (-1, 20), true))
"""


def loan_default_rate_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    band = F.lit("A")
    for upto, name in reversed(INCOME_BANDS):
        band = F.when(F.col("total_income") <= upto, name).otherwise(band)
    rows = clean_borrowers(read_table(spark, data_dir, "borrowers")).where("total_income is not null")
    return default_rates(rows, band.alias("income_band"))


LOAN_DEFAULT_RATE_BY_INCOME_BAND_SQL = _CLEAN_SQL + """
select case when total_income <= 30000 then 'E' when total_income <= 50000 then 'D' when total_income <= 200000 then 'C' when total_income <= 1000000 then 'B' else 'A' end as income_band,
  count(*) as borrowers, count(*) filter (debt = 1) as defaults, round_even(count(*) filter (debt = 1) / count(*), 3) * 100 as default_rate
from clean where total_income is not null group by 1
"""


def loan_default_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass over the borrowers, in which each counts once under every factor."""
    levels = {"children": F.col("children").cast("string"), "family_status_id": F.col("family_status_id").cast("string"),
              "purpose": keyword_category("purpose", PURPOSES, NO_PURPOSE)}
    factors = F.explode(F.array(*(F.struct(F.lit(name).alias("factor"), level.alias("level")) for name, level in levels.items())))
    rows = clean_borrowers(read_table(spark, data_dir, "borrowers")).select("debt", factors.alias("of")).select("debt", "of.*")
    return default_rates(rows, "factor", "level")


LOAN_DEFAULT_RATE_BY_GROUP_SQL = _CLEAN_SQL + """
select factor, level, count(*) as borrowers, count(*) filter (debt = 1) as defaults, round_even(count(*) filter (debt = 1) / count(*), 3) * 100 as default_rate
from (select 'children' as factor, children::varchar as level, debt from clean union all select 'family_status_id', family_status_id::varchar, debt from clean
  union all select 'purpose', case when lower(purpose) like '%автом%' then 'операции с автомобилем' when lower(purpose) like '%жил%' or lower(purpose) like '%недвиж%' then 'операции с недвижимостью'
    when lower(purpose) like '%свад%' then 'проведение свадьбы' when lower(purpose) like '%образов%' then 'получение образования' else 'нет категории' end, debt from clean)
group by 1, 2
"""
