"""DuckDB statements of what the queries return, kept beside their Spark code.

Each ``pocketyield/operators/<name>.sql`` file restates one query's definition
in plain SQL over the raw tables (registered as views under their table
names). Statements built on another result name it as a view; ``compose``
inlines those views as common table expressions. The statements are
independent test oracles: they share no code with the Spark operators.
"""

from __future__ import annotations

from importlib import resources

PAIR = ("WNAT", "USDQ")
HALF_HOUR = "30 minutes"


def load(name: str, **params: object) -> str:
    """Text of ``pocketyield/operators/<name>.sql`` with ``{param}`` placeholders filled in."""
    text = resources.files("pocketyield.operators").joinpath(f"{name}.sql").read_text()
    for key, value in params.items():
        text = text.replace("{" + key + "}", str(value))
    return "\n".join(ln for ln in text.splitlines() if not ln.lstrip().startswith("--")).strip()


def _split_with(sql: str) -> tuple[str, str]:
    """(CTE list, final statement) of a statement that starts with WITH, else ("", sql)."""
    if not sql.upper().startswith("WITH "):
        return "", sql
    body = sql[len("WITH "):]
    depth = 0
    for j, ch in enumerate(body):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif depth == 0 and ch.isspace() and body[j + 1:j + 7].upper() == "SELECT":
            return body[:j].rstrip().rstrip(","), body[j:].strip()
    raise ValueError("no final SELECT found")


def compose(sql: str, **views: str) -> str:
    """``sql`` with each named view defined inline as a CTE (views listed in dependency order).

    A view's own common table expressions stay nested inside it, so names never clash.
    """
    ctes = [f"{name} AS (\n{text}\n)" for name, text in views.items()]
    own_ctes, final = _split_with(sql)
    if own_ctes:
        ctes.append(own_ctes)
    return "WITH " + ",\n".join(ctes) + "\n" + final


def _base(width: str = HALF_HOUR) -> dict[str, str]:
    """The shared views: first deliveries, per-swap rows, window aggregates and complete windows."""
    return {
        "first_deliveries": load("first_deliveries"),
        "swap_yields_rows": load("swap_yields"),
        "swap_yields": "SELECT * FROM swap_yields_rows",
        "window_aggregates": load("window_aggregates", width=width),
        "window_yields": load("window_yields"),
        "pool_token_metadata": load("pool_token_metadata"),
        "tracked": load("tracked_pools"),
    }


def _with_base(sql: str, width: str = HALF_HOUR, **more: str) -> str:
    return compose(sql, **_base(width), **more)


def statements() -> dict[str, str]:
    """Query name -> DuckDB statement, for every query whose result SQL can state."""
    a, b = PAIR
    pair_windows = load("pair_windows", a=a, b=b)
    stages = load("event_stages")
    stage_view = {"event_stages": stages}
    window_sql = "SELECT * FROM window_yields"
    latest = load("latest_snapshot")
    ranges = load("range_yields")
    daily_view = {"daily_pool_yields": "SELECT * FROM window_yields"}
    out = {
        "swap_yields": _with_base("SELECT * FROM swap_yields"),
        "window_yields": _with_base(window_sql),
        "window_aggregates": _with_base("SELECT * FROM window_aggregates"),
        "hourly_pool_yields": _with_base(window_sql, "1 hour"),
        "daily_pool_yields": _with_base(window_sql, "1 day"),
        "monthly_pool_yields": _with_base(load("monthly_pool_yields")),
        "latest_snapshot": _with_base(latest),
        "pair_windows": _with_base(pair_windows),
        "pair_swaps": _with_base(load("pair_swaps", a=a, b=b)),
        "swap_fee_series": _with_base(load("swap_fee_series", a=a, b=b)),
        "window_metric_series": _with_base(load("window_metric_series"), pair_windows=pair_windows),
        "tracked_swap_yields": _with_base("SELECT * FROM swap_yields WHERE pool IN (SELECT pool FROM tracked)"),
        "tracked_window_yields": _with_base(
            "SELECT * FROM window_yields WHERE pool IN (SELECT pool FROM tracked)"
        ),
        "dedup_swap_events": load("first_deliveries"),
        "normalize_pools": (
            "SELECT lower(trim(pool)) AS pool, lower(trim(token0)) AS token0, lower(trim(token1)) AS token1, "
            "fee, tickSpacing FROM pool_created"
        ),
        "pool_token_metadata": load("pool_token_metadata"),
        "filter_pools": _with_base(
            "SELECT * FROM swap_events WHERE lower(trim(contract_address)) IN (SELECT pool FROM tracked)"
        ),
        "join_pools": _with_base(
            "SELECT evt_tx_hash, evt_index, pool, fee, tickSpacing, token0, token1 FROM event_stages", **stage_view
        ),
        "join_tokens": _with_base(
            "SELECT evt_tx_hash, evt_index, pool, fee, tickSpacing, token0, token1, symbol0, decimals0, "
            "symbol1, decimals1 FROM event_stages",
            **stage_view,
        ),
        "filter_known_tokens": _with_base(
            "SELECT evt_tx_hash, evt_index, pool, fee, tickSpacing, token0, token1, symbol0, decimals0, "
            "symbol1, decimals1 FROM event_stages WHERE decimals0 IS NOT NULL AND decimals1 IS NOT NULL",
            **stage_view,
        ),
        "swap_day_prices": _with_base(
            "SELECT evt_tx_hash, evt_index, pool, CAST(evt_block_time AS DATE) AS day, token0_price, token1_price "
            "FROM swap_yields"
        ),
        "tick_price": _with_base(
            "SELECT evt_tx_hash, evt_index, tick, pow(1.0001e0, tick) AS price FROM first_deliveries"
        ),
        "tick_range_compat": _with_base(
            "SELECT evt_tx_hash, evt_index, pool, tick, tickSpacing, low_tick_compat AS low_tick, "
            "CAST(low_tick_compat + tickSpacing AS INTEGER) AS top_tick FROM event_stages WHERE known_pool",
            **stage_view,
        ),
        "tick_range_floor": _with_base(
            "SELECT evt_tx_hash, evt_index, pool, tick, tickSpacing, low_tick_floor AS low_tick, "
            "CAST(low_tick_floor + tickSpacing AS INTEGER) AS top_tick FROM event_stages WHERE known_pool",
            **stage_view,
        ),
        "range_prices": _with_base(
            "SELECT evt_tx_hash, evt_index, pow(1.0001e0, low_tick_compat) AS low_tick_price, "
            "pow(1.0001e0, low_tick_compat + tickSpacing) AS top_tick_price, sqrt(pow(1.0001e0, tick)) AS sqrt_price, "
            "sqrt(pow(1.0001e0, low_tick_compat)) AS sqrt_low_tick_price, "
            "sqrt(pow(1.0001e0, low_tick_compat + tickSpacing)) AS sqrt_top_tick_price "
            "FROM event_stages WHERE known_pool",
            **stage_view,
        ),
        "range_reserves": _with_base(
            "SELECT evt_tx_hash, evt_index, liquidity, token0_reserve, token1_reserve FROM swap_yields"
        ),
        "swap_fees": _with_base(
            "SELECT evt_tx_hash, evt_index, amount0, amount1, fee / 1000000e0 AS fee_fraction, fee0, fee1 FROM swap_yields"
        ),
        "swap_usd_values": _with_base(
            "SELECT evt_tx_hash, evt_index, token0_reserve_usd, token1_reserve_usd, fee0_usd, fee1_usd, fee_usd, "
            "reserves_usd FROM swap_yields"
        ),
        "range_yields": _with_base(ranges),
        "above_average_ranges": _with_base(load("above_average_ranges"), range_yields=ranges),
        "top_ranges": _with_base(load("top_ranges", k=3), range_yields=ranges),
        "tick_liquidity_profile": _with_base(load("tick_liquidity_profile")),
        "range_width_backtest": _with_base(load("range_width_backtest")),
        "pool_markouts": _with_base(load("pool_markouts")),
        "range_lifetimes": _with_base(load("range_lifetimes")),
        "round_trip_volume": _with_base(load("round_trip_volume")),
        "price_mismatch_report": _with_base(load("price_mismatch_report")),
        "hourly_token_prices": _with_base(load("hourly_token_prices")),
        "allocate_liquidity": _with_base(load("allocate_liquidity", budget="1000000e0"), range_yields=ranges),
        "fee_tier_comparison": _with_base(load("fee_tier_comparison"), "1 day", **daily_view),
        "pool_leaderboard": _with_base(load("pool_leaderboard", k=10), "1 day", **daily_view),
        "pool_volume_usd": _with_base(load("pool_volume_usd")),
        "token_fee_income": _with_base(load("token_fee_income")),
        "price_coverage_gaps": _with_base(load("price_coverage_gaps")),
        "yield_momentum": _with_base(load("yield_momentum")),
        "window_yield_changes": _with_base(load("window_yield_changes")),
        "swap_coverage_report": _with_base(load("swap_coverage_report")),
        "unknown_pool_addresses": load("unknown_pool_addresses"),
        "late_arrival_report": _with_base(load("late_arrival_report", limit_seconds=3600)),
        "validate_swap_events": _with_base(load("validate_swap_events")),
        "price_reachable_tokens": load("price_reachable_tokens"),
        "token_pair_components": load("token_pair_components"),
        "export_swap_files": _with_base(
            "SELECT coalesce(symbol0, '') || '_' || coalesce(symbol1, '') AS pair, pool, count(*) AS swaps "
            "FROM swap_yields GROUP BY ALL"
        ),
        "export_window_files": _with_base(
            "SELECT symbol0 || '_' || symbol1 AS pair, pool, count(*) AS windows FROM window_yields GROUP BY ALL"
        ),
        "backfill_window_yields": _with_base(
            "SELECT * FROM window_yields WHERE evt_block_time >= TIMESTAMP '2024-03-01' "
            "AND evt_block_time < TIMESTAMP '2024-04-01'"
        ),
    }
    same_as = {
        "refresh_dashboard_tables": "latest_snapshot",
        "latest_snapshot_from_files": "latest_snapshot",
        "streaming_latest_snapshot": "latest_snapshot",
        "incremental_latest_snapshot": "latest_snapshot",
        "rollup_swap_files": "window_yields",
        "streaming_window_yields": "window_yields",
        "incremental_window_yields": "window_yields",
        "reprice_after_price_update": "window_yields",
        "streaming_swap_yields": "swap_yields",
        "incremental_swap_yields": "swap_yields",
    }
    for name, source in same_as.items():
        out[name] = out[source]
    return out

