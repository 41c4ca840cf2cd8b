"""Table folders, DuckDB views and a small hand-built table set whose expected
results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
from pyspark.sql import SparkSession

from pocketyield.sources import schemas
from pocketyield.sources.tables import SwapTables

TABLES = ["swap_events", "pool_created", "erc20_tokens", "token_prices_daily", "tracked_pools"]


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR, which must be set)."""
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    return os.path.join(data_dir(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


# Hand-built tables ---------------------------------------------------------
# Tokens A, B, W have 18 decimals, U has 6, X is missing from the token table.
# Pools: ab = A/B (fee 3000, spacing 60), uw = U/W (fee 500, spacing 10),
# xb = X/B; zz emits swaps but was never created. Prices on 2024-01-01:
# A = 2, B = 2, U = 1, W = 2000; on 2024-01-02 only B = 2.

A = "0x" + "a" * 40
B = "0x" + "b" * 40
U = "0x" + "c" * 40
W = "0x" + "d" * 40
X = "0x" + "e" * 40
POOL_AB = "0x" + "1" * 40
POOL_UW = "0x" + "2" * 40
POOL_XB = "0x" + "3" * 40
POOL_ZZ = "0x" + "4" * 40
E18 = "000000000000000000"


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def hand_swap_rows():
    """(n, pool, time, tick, liquidity, amount0, amount1) of the hand cases; n is evt_index."""
    return [
        (1, POOL_AB.upper().replace("0X", "0x"), "2024-01-01 00:07:00", 30, "1" + "0" * 24, "1000" + E18, "-990" + E18),
        (2, POOL_AB, "2024-01-01 00:29:59", -30, "1" + "0" * 24, "-495" + E18, "500" + E18),
        (3, POOL_AB, "2024-01-01 00:30:00", -60, "1" + "0" * 24, "100" + E18, "-99" + E18),
        (4, POOL_AB, "2024-01-01 02:00:00", 0, "0", "100" + E18, "-99" + E18),
        (5, POOL_AB, "2024-01-02 00:05:00", 30, "1" + "0" * 24, "1000" + E18, "-990" + E18),
        (6, POOL_AB, "2024-01-02 00:10:00", 30, "1" + "0" * 24, "-990" + E18, "1000" + E18),
        (7, POOL_UW, "2024-01-01 00:10:00", 200005, "1" + "0" * 19, "10000000000", "-4" + E18),
        (8, POOL_XB, "2024-01-01 00:11:00", 10, "1" + "0" * 19, "5" + E18, "-5" + E18),
        (9, POOL_ZZ, "2024-01-01 00:12:00", 10, "1" + "0" * 19, "5" + E18, "-5" + E18),
    ]


def build_hand_tables(spark: SparkSession, extra_swaps: list[tuple] | None = None) -> SwapTables:
    """The hand cases as raw tables (swap 1 arrives twice; the re-send lands later)."""
    swaps = []
    for n, pool, t, tick, liq, a0, a1 in hand_swap_rows():
        landed = _ts(t) + dt.timedelta(seconds=15)
        swaps.append((pool, f"0xT{n:063d}", n, _ts(t), n, "0xs", "0xr", a0, a1, "0", liq, tick, landed))
    first = swaps[0]
    swaps.append(first[:12] + (first[12] + dt.timedelta(hours=2),))
    swaps.extend(extra_swaps or [])
    pool_rows = [
        (POOL_AB.upper().replace("0X", "0x"), A.upper().replace("0X", "0x"), B, 3000, 60),
        (POOL_UW, U, W, 500, 10),
        (POOL_XB, X, B, 3000, 60),
    ]
    pools = [(p, t0, t1, fee, s, "0xf", "0xc", 1, _ts("2023-01-01 00:00:00"), 1, "ethereum") for p, t0, t1, fee, s in pool_rows]
    tokens = [(A, "A", 18, "ethereum"), (B, "B", 18, "ethereum"), (U, "U", 6, "ethereum"), (W, "W", 18, "ethereum")]
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    prices = [(A, d1, 2.0, "ethereum"), (B, d1, 2.0, "ethereum"), (U, d1, 1.0, "ethereum"),
              (W, d1, 2000.0, "ethereum"), (B, d2, 2.0, "ethereum")]
    tracked = [(f" {POOL_AB.upper().replace('0X', '0x')} ", "main", _ts("2023-12-01 00:00:00")),
               (POOL_AB, "again", _ts("2023-12-02 00:00:00")),
               ("0x" + "9" * 40, "not a pool", _ts("2023-12-03 00:00:00"))]
    return SwapTables(
        swap_events=spark.createDataFrame(swaps, schemas.SWAP_EVENTS),
        pool_created=spark.createDataFrame(pools, schemas.POOL_CREATED),
        erc20_tokens=spark.createDataFrame(tokens, schemas.ERC20_TOKENS),
        token_prices_daily=spark.createDataFrame(prices, schemas.TOKEN_PRICES_DAILY),
        tracked_pools=spark.createDataFrame(tracked, schemas.TRACKED_POOLS),
    )
