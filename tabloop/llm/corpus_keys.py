"""Totals over the whole corpus for the keys of each group of documents.

Some steps must know about each of a text's many n-grams how often the whole corpus has it. One table row per n-gram
would make the corpus many times larger, and the table of totals is too large to hand to every task. So documents are
dealt to groups of bounded size. A group sends its distinct keys, packed into one binary value per owner; the owner of
a range of keys adds them up and answers each group for its own keys. Then each group meets its answers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 4 << 20

Keys = tuple[np.ndarray, np.ndarray]  # ascending distinct keys, and a number for each


def pack(keys: np.ndarray, width: int) -> bytes:
    """The first `width` bytes of ascending keys, byte position by byte position, which compresses well."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(packed: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(width, -1)
    whole = np.zeros((planes.shape[1], 8), np.uint8)
    whole[:, :width] = planes.T
    return whole.reshape(-1).view(">u8").astype(np.uint64)


def shorten(keys: np.ndarray, width: int) -> np.ndarray:
    """Hashes cut to their first `width` bytes."""
    return keys & np.uint64(((1 << 64) - 1) ^ ((1 << (64 - 8 * width)) - 1))


def group_documents(docs: DataFrame, by: list[str], text: str = "text", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """`docs` with a column `group` that follows from the columns `by`; a group has about `group_bytes` of text."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return docs.withColumn("group", F.pmod(F.xxhash64(*by), F.lit(size // group_bytes + 1)).cast("int"))


def owner_bounds(keys: np.ndarray, owners: int) -> np.ndarray:
    """Where each owner's range begins and ends in ascending keys."""
    return np.searchsorted(keys >> np.uint64(32), (np.arange(owners + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(owners))


def totals(groups: DataFrame, keys: Callable[[pa.Table], dict[str, Keys]], widths: dict[str, int],
           answer: Callable[[str, np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(group, kind, keys, numbers, n_keys, n_total): for each kind of key, the answers of each owner to each group.

    `keys` gives the distinct keys of a group by kind, with a number each. `answer` takes a kind, the number sent, the
    total over all groups and the number of groups with the key, and says which keys to answer with their total.
    Every owner answers every group, and adds how many keys it has and the sum of their totals.
    """
    owners = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(table: pa.Table) -> pa.Table:
        rows = []
        for kind, (found, numbers) in keys(table).items():
            at = owner_bounds(found, owners)
            for owner, (start, end) in enumerate(zip(at, at[1:])):
                rows.append((table["group"][0].as_py(), owner, kind, pack(found[start:end], widths[kind]), numbers[start:end].astype("<u4").tobytes()))
        return pa.table(dict(zip(("group", "owner", "kind", "keys", "numbers"), zip(*rows))), SENT)

    def own(table: pa.Table) -> pa.Table:
        rows = []
        for kind in widths:
            part = table.filter(pa.compute.equal(table["kind"], kind))
            asked = [unpack(x, widths[kind]) for x in part["keys"].to_pylist()]
            if not asked:
                continue
            sizes = np.fromiter(map(len, asked), np.int64, len(asked))
            found = np.concatenate(asked)
            numbers = np.concatenate([np.frombuffer(x, "<u4") for x in part["numbers"].to_pylist()]).astype(np.int64)
            order = np.argsort(found, kind="stable")
            starts = np.flatnonzero(np.r_[True, found[order][1:] != found[order][:-1]]) if len(found) else np.zeros(0, np.int64)
            copies = np.diff(np.r_[starts, len(found)])
            sums = np.add.reduceat(numbers[order], starts) if len(starts) else starts
            total, groups_with = np.empty(len(found), np.int64), np.empty(len(found), np.int64)
            total[order], groups_with[order] = np.repeat(sums, copies), np.repeat(copies, copies)
            wanted = answer(kind, numbers, total, groups_with)
            n_keys, n_total, begin = int((sums > 0).sum()), int(sums.sum()), 0
            for group, size in zip(part["group"].to_pylist(), sizes.tolist()):
                chosen = np.flatnonzero(wanted[begin:begin + size]) + begin
                rows.append((group, kind, pack(found[chosen], widths[kind]), total[chosen].astype("<u4").tobytes(), n_keys, n_total))
                begin += size
        return pa.table(dict(zip(ANSWERED.names, zip(*rows))), ANSWERED)

    sent = groups.groupBy("group").applyInArrow(send, "group int, owner int, kind string, keys binary, numbers binary")
    return sent.groupBy("owner").applyInArrow(own, "group int, kind string, keys binary, numbers binary, n_keys long, n_total long")


SENT = pa.schema([("group", pa.int32()), ("owner", pa.int32()), ("kind", pa.string()), ("keys", pa.binary()), ("numbers", pa.binary())])
ANSWERED = pa.schema([("group", pa.int32()), ("kind", pa.string()), ("keys", pa.binary()), ("numbers", pa.binary()), ("n_keys", pa.int64()), ("n_total", pa.int64())])


def answers(table: pa.Table, kind: str, width: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Ascending keys and totals of one kind that a group received, and the number of all keys and sum of all totals."""
    part = table.filter(pa.compute.equal(table["kind"], kind))
    found = np.concatenate([np.zeros(0, np.uint64), *(unpack(x, width) for x in part["keys"].to_pylist())])
    numbers = np.concatenate([np.zeros(0, "<u4"), *(np.frombuffer(x, "<u4") for x in part["numbers"].to_pylist())])
    order = np.argsort(found)
    return found[order], numbers[order].astype(np.int64), sum(part["n_keys"].to_pylist()), sum(part["n_total"].to_pylist())


def apply_answers(known: Keys, asked: np.ndarray, default: np.ndarray) -> np.ndarray:
    """The total of each key in `asked`, or its default where no answer came."""
    keys, numbers = known
    if not len(keys):
        return default
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, numbers[at], default)
