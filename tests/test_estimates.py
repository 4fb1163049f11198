"""Estimates against exact values computed by DuckDB, within each estimate's error bound."""

from __future__ import annotations

import math

import pytest

from contextlens.functions.tokens import TOKEN_PATTERN
from contextlens.plans.estimates import (
    QUANTILES,
    approx_distinct_users_per_symbol,
    approx_tokens_per_post_quantiles,
    sampled_target_share,
)
from contextlens.plans.reports import DEFAULT_TARGET
from tests.conftest import data_dir
from tests.oracle import duck

EXACT_USERS_SQL = """
with cp as (select "user".id as user_id, unnest(regexp_extract_all(text, '(?s).', 0)) as symbol
            from posts where delete is null)
select symbol, count(distinct user_id) from cp
where symbol in (select symbol from lexicon where symbol is not null) group by 1
"""

TOKENS_PER_ROW_SQL = "select coalesce(len(regexp_extract_all(text, '{pat}', 0)), 0) from posts where delete is null".format(
    pat=TOKEN_PATTERN.replace("'", "''")
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_distinct_users_within_five_percent(spark, folder):
    exact = dict(duck(folder).execute(EXACT_USERS_SQL).fetchall())
    got = {r["symbol"]: r["users"] for r in approx_distinct_users_per_symbol(spark, folder).collect()}
    assert set(got) == set(exact)
    for symbol, users in exact.items():
        assert abs(got[symbol] - users) <= 0.05 * users, symbol


def test_token_quantiles_rank_error(spark, folder):
    sizes = [r[0] for r in duck(folder).execute(TOKENS_PER_ROW_SQL).fetchall()]
    got = {r["q"]: r["tokens"] for r in approx_tokens_per_post_quantiles(spark, folder).collect()}
    assert sorted(got) == QUANTILES
    total = len(sizes)
    for q, v in got.items():
        below = sum(1 for n in sizes if n < v) / total
        at_most = sum(1 for n in sizes if n <= v) / total
        assert below <= q + 0.001 and at_most >= q - 0.001, (q, v)


def test_sampled_share_within_bounds(spark, folder):
    live, hits = duck(folder).execute(
        "select count(*), count(*) filter (where contains(text, ?)) from posts where delete is null", [DEFAULT_TARGET]
    ).fetchone()
    row = sampled_target_share(spark, folder).first()
    f = 0.01
    p = hits / live
    assert abs(row["sampled"] - f * live) <= 4 * math.sqrt(f * live)
    assert abs(row["share"] - p) <= 4 * math.sqrt(p * (1 - p) / (f * live)) + 1 / (f * live)
    assert row["matching"] <= row["sampled"]
