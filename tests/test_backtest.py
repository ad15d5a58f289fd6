from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tabloop.plans.backtest import backtest, features_by_cutoff, month_starts
from tabloop.sources.tables import read_table
from tests.helpers import sf_dir

PURCHASES = "client_id long, date date, quantity int, price double"
MESSAGES = "client_id long, date date, event string"


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


@pytest.fixture(scope="module")
def logs(spark):
    """Made-up logs: clients 0 to 19 buy every month, clients 20 to 39 bought once."""
    rows = [(client, datetime.date(2022 + month // 12, month % 12 + 1, 5), 1, 10.0) for client in range(20) for month in range(14)]
    rows += [(client, day("2022-01-20"), 2, 5.0) for client in range(20, 40)]
    rows += [(None, day("2022-03-01"), 1, 1.0), rows[0]]
    return spark.createDataFrame(rows, PURCHASES), spark.createDataFrame([(3, day("2022-02-01"), " Send ")], MESSAGES)


def test_cutoffs_lie_inside_the_purchases(spark, logs):
    found = month_starts(logs[0])
    assert found[0] == day("2022-02-01") and found[-1] == day("2022-11-01")  # 89 days before 2023-02-05 is 2022-11-08
    assert month_starts(logs[0].where("false")) == []


def test_loyal_clients_are_told_from_lost_ones(logs):
    found = {row.cutoff: row for row in backtest(*logs).collect()}
    assert min(found) == day("2022-06-01")  # from February to May it is only 89 days
    for cutoff, row in found.items():
        earlier = [c for c in month_starts(logs[0]) if (cutoff - c).days >= 90]
        assert (row.clients, row.buyers, row.train_rows) == (40, 20, 40 * len(earlier))
        assert row.roc_auc == 1.0


def test_features_know_nothing_after_their_cutoff(spark, logs):
    cutoffs = month_starts(logs[0])
    later = spark.createDataFrame([(25, day("2022-06-01"), 9, 99.0)], PURCHASES)
    message = spark.createDataFrame([(25, day("2022-06-01"), "click")], MESSAGES)
    before, after = (features_by_cutoff(*both, cutoffs).where(F.col("cutoff") <= day("2022-06-01")).drop("buyer")
                     for both in (logs, (logs[0].union(later), logs[1].union(message))))
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0
    changed = features_by_cutoff(logs[0].union(later), logs[1], cutoffs).where("client_id = 25 and buyer = 1")
    assert [row.cutoff for row in changed.orderBy("cutoff").collect()] == [day("2022-04-01"), day("2022-05-01"), day("2022-06-01")]


def test_short_or_empty_logs_have_no_tested_cutoff(logs):
    assert backtest(logs[0].where("date < '2022-05-01'"), logs[1]).collect() == []
    assert backtest(logs[0].where("false"), logs[1]).collect() == []


def test_counts_equal_plain_ones_and_later_rows_change_nothing(spark):
    purchases, messages = (read_table(spark, sf_dir("sf0.001"), name) for name in ("purchases", "messages"))
    found = backtest(purchases, messages).orderBy("cutoff").collect()
    bought = [(row.client_id, row.date) for row in purchases.select("client_id", "date").collect()]
    for row in found:
        clients = {client for client, date in bought if date < row.cutoff}
        buyers = {client for client, date in bought if client in clients and 0 <= (date - row.cutoff).days <= 89}
        assert (row.clients, row.buyers) == (len(clients), len(buyers))
    middle = found[len(found) // 2]
    end = middle.cutoff + datetime.timedelta(90)
    cut = backtest(purchases.where(F.col("date") < end), messages.where(F.col("date") < end)).where(F.col("cutoff") == middle.cutoff).collect()
    if cut:  # the cutoff counts only where a purchase lies on its last day or later
        assert cut[0][:4] == middle[:4] and cut[0].roc_auc == pytest.approx(middle.roc_auc, abs=1e-6)
