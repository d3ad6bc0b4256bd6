"""Evaluate the models on holdout periods, against simple baselines and on edge-case rows."""

from datetime import date

import numpy as np
import pytest

from ledgersync.models import clients, demand, identity, queries, returns
from ledgersync.models.recommend import recommend
from ledgersync.sources.tables import from_parquet
from ledgersync.sql import load_statement
from tests.compare import assert_tables_equal, to_multiset, connect_duckdb
from tests.made_up import make_row


@pytest.fixture(params=["odd_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_large(folder, sample_folder) -> bool:
    """Return whether the dataset is large enough for meaningful accuracy metrics."""
    return folder == sample_folder


@pytest.fixture
def sql(folder):
    connection = connect_duckdb(folder)
    for name in ("decoded_movements", "decoded_headers", "ledger_facts"):
        connection.sql(load_statement(name)).create_view(name)
    return connection.sql


def roc_auc(y_true, y_score) -> float:
    n_pos = y_true.sum()
    return (y_score.rank()[y_true].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(y_true) - n_pos)
    )


def mean_squared_error(y_true, y_pred) -> float:
    return ((y_true - y_pred) ** 2).mean()


def test_return_risk_outperforms_overall_and_product_rate_baselines(
    spark, folder, sql, is_large
):
    sql("""WITH sold AS (
               SELECT store_id, doc, product_code, min(day) AS sale_date FROM decoded_movements
               WHERE qty_milli > 0 AND contains(doc, '/') AND store_id IS NOT NULL
                 AND product_code IS NOT NULL GROUP BY ALL)
           SELECT *, EXISTS (FROM decoded_movements m WHERE qty_milli < 0 AND m.doc = s.doc
                             AND m.store_id = s.store_id AND m.product_code = s.product_code
                             AND day - sale_date BETWEEN 0 AND 30) AS returned
           FROM sold s""").create_view("items")
    result = queries.return_risk_model(spark, folder)
    assert_tables_equal(
        result.drop("risk"), sql("FROM items WHERE sale_date >= '2026-02-01'")
    )
    scored = result.toPandas()
    history = sql("FROM items WHERE sale_date < '2026-01-01'").df()
    assert scored.risk.between(0, 1).all()
    if is_large:
        overall_rate = history.returned.mean()
        labels = scored.returned
        product_rates = scored.product_code.map(
            history.groupby("product_code").returned.mean()
        )
        assert mean_squared_error(labels, scored.risk) < mean_squared_error(
            labels, overall_rate
        )
        baseline_auc = roc_auc(labels, product_rates.fillna(overall_rate))
        assert roc_auc(labels, scored.risk) > baseline_auc


def test_repurchase_model_outperforms_constant_and_recency_baselines(
    spark, folder, sql, is_large
):
    result = queries.repurchase_model(spark, folder)
    expected = sql("""SELECT client_id,
                  (DATE '2026-04-01' - max(day) FILTER (day < '2026-04-01'))::INT AS recency_days,
                  bool_or(day BETWEEN '2026-04-01' AND '2026-06-29') AS bought
           FROM decoded_headers WHERE client_id IS NOT NULL
           GROUP BY client_id HAVING recency_days IS NOT NULL""")
    assert_tables_equal(result.drop("probability"), expected)
    scored = result.toPandas()
    assert scored.probability.between(0, 1).all()
    if is_large:
        labels = scored.bought
        assert mean_squared_error(labels, scored.probability) < mean_squared_error(
            labels, labels.mean()
        )
        baseline_auc = roc_auc(labels, -scored.recency_days)
        assert roc_auc(labels, scored.probability) > baseline_auc


def test_demand_forecast_outperforms_trailing_mean_baseline(
    spark, folder, sql, is_large
):
    weekly_demand = sql("""SELECT store_id, product_code, week_start,
                  sum(if(day - week_start BETWEEN 0 AND 6, qty_milli, 0))::BIGINT AS actual_milli,
                  sum(if(DATE '2026-06-01' - day BETWEEN 1 AND 56, qty_milli, 0)) / 8 AS baseline
           FROM (SELECT *, DATE '2026-06-01' + unnest([0, 7, 14, 21]) AS week_start
                 FROM decoded_movements)
           WHERE qty_milli > 0 AND store_id IS NOT NULL AND product_code IS NOT NULL
           GROUP BY 1, 2, 3 HAVING min(day) < '2026-06-01'""")
    result = queries.demand_forecast(spark, folder)
    assert_tables_equal(
        result.drop("forecast_milli"), weekly_demand.select("* EXCLUDE (baseline)")
    )
    forecast = result.toPandas()
    reference = weekly_demand.df()
    assert (
        np.isfinite(forecast.forecast_milli).all()
        and (forecast.forecast_milli >= 0).all()
    )
    if is_large:
        forecast_mse = mean_squared_error(
            forecast.actual_milli, forecast.forecast_milli
        )
        assert forecast_mse < mean_squared_error(
            reference.actual_milli, reference.baseline
        )
        assert forecast.forecast_milli.sum() == pytest.approx(
            reference.baseline.sum(), rel=0.2
        )


def test_client_segments_form_compact_converged_clusters(spark, folder, sql, is_large):
    result = queries.client_segments(spark, folder)
    expected = sql("""SELECT client_id,
                  count(DISTINCT (store_id, txn_id)) FILTER (feed = 'sales') AS order_count,
                  sum(amount_cents) FILTER (feed = 'sales') / order_count AS order_cents,
                  count(*) FILTER (feed = 'returns') / count(*) AS return_share
           FROM ledger_facts GROUP BY client_id HAVING order_count > 0""")
    assert_tables_equal(result.drop("segment"), expected)
    actual = result.toPandas()
    assert actual.segment.between(0, 4).all()
    if is_large:
        features = (
            np.log(actual.order_count),
            np.log1p(actual.order_cents.clip(0)),
            actual.return_share,
        )
        scaled = np.column_stack(
            [(col - col.mean()) / col.std(ddof=0) for col in features]
        )
        centroids = np.array(
            [scaled[actual.segment == segment].mean(0) for segment in range(5)]
        )
        sq_distances = ((scaled[:, None] - centroids) ** 2).sum(2)
        assert (sq_distances.argmin(1) == actual.segment).mean() >= 0.98
        assert (
            sq_distances[np.arange(len(actual)), actual.segment].sum()
            <= (scaled**2).sum() / 2
        )


def test_recommendations_are_unseen_ranked_and_outperform_best_sellers(
    spark, folder, sql, is_large
):
    purchases = sql(
        """SELECT DISTINCT client_id, trim(product_code, ' ') AS sku, day < '2026-04-01' AS known
           FROM decoded_movements
           WHERE qty_milli > 0 AND client_id IS NOT NULL AND sku IS NOT NULL AND day IS NOT NULL"""
    ).df()
    train = purchases[purchases.known]
    holdout = purchases[~purchases.known]
    buyer_counts = train.sku.value_counts().to_dict()
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    holdout_pairs = set(zip(holdout.client_id, holdout.sku))
    recs = (
        queries.product_recommendations(spark, folder).toPandas().sort_values("place")
    )
    assert set(recs.client_id) <= set(train.client_id) and np.isfinite(recs.score).all()
    baseline_hits = 0
    for client_id, purchased_skus in train.groupby("client_id").sku.agg(set).items():
        eligible = [sku for sku in best_sellers if sku not in purchased_skus]
        client_recs = recs[recs.client_id == client_id]
        assert list(client_recs.place) == list(range(1, min(10, len(eligible)) + 1))
        assert client_recs.sku.is_unique and set(client_recs.sku) <= set(eligible)
        assert client_recs.score.is_monotonic_decreasing
        baseline_hits += sum((client_id, sku) in holdout_pairs for sku in eligible[:10])
    if is_large:
        assert len(set(zip(recs.client_id, recs.sku)) & holdout_pairs) > baseline_hits


def test_recommendations_outperform_best_sellers_by_20_percent_at_scale(
    spark, data_dir
):
    folder = str(data_dir / "sf0.1")
    connection = connect_duckdb(folder)
    connection.sql(load_statement("decoded_movements")).create_view("decoded")
    connection.register(
        "found", queries.product_recommendations(spark, folder).toArrow()
    )
    train_client_count, hits, baseline_hits = connection.sql("""WITH bought AS (
               SELECT client_id, trim(product_code, ' ') AS sku, min(day) < '2026-04-01' AS known
               FROM decoded WHERE qty_milli > 0 AND day IS NOT NULL GROUP BY 1, 2
           ), known AS (
               FROM bought WHERE known AND client_id IS NOT NULL AND sku IS NOT NULL
           ), ranked AS (
               SELECT sku, row_number() OVER (ORDER BY count(*) DESC, sku) AS place
               FROM known GROUP BY sku
           ), best_seller_hits AS (
               SELECT b.client_id FROM bought b JOIN ranked r ON r.sku = b.sku
               JOIN known k ON k.client_id = b.client_id JOIN ranked owned ON owned.sku = k.sku
               WHERE NOT b.known GROUP BY b.client_id, r.place
               HAVING r.place - count(*) FILTER (owned.place < r.place) <= 10
           )
           SELECT (SELECT count(DISTINCT client_id) FROM known),
                  (SELECT count(*) FROM found JOIN bought USING (client_id, sku) WHERE NOT known),
                  (SELECT count(*) FROM best_seller_hits)""").fetchall()[0]
    assert train_client_count >= 5000
    assert hits >= 1.2 * baseline_hits > 0


def test_models_have_no_data_leakage_from_holdout_period(spark, sample_folder):
    sources = from_parquet(spark, sample_folder)
    movements = sources["movement"]
    headers = sources["sale_header"]
    april, june = date(2026, 4, 1), date(2026, 6, 1)
    models = [
        (
            lambda df: returns.predict_return_risk(
                df, sources["product"], date(2026, 2, 1)
            ),
            movements,
            "qty_milli > 0 OR date_key < 20260201",
        ),
        (
            lambda df: clients.predict_repurchase_probability(df, april),
            headers,
            "date_key < 20260401",
        ),
        (lambda df: recommend(df, april), movements, "date_key < 20260401"),
        (
            lambda df: demand.forecast_weekly_demand(df, june),
            movements,
            "date_key < 20260601",
        ),
    ]
    for model, input_df, train_filter in models:
        full_preds, filtered_preds = (
            model(df).toPandas().iloc[:, -1]
            for df in (input_df, input_df.where(train_filter))
        )
        np.testing.assert_allclose(
            np.sort(full_preds), np.sort(filtered_preds), rtol=1e-9
        )


def test_find_fuzzy_duplicates(sources_of):
    # All names, numbers and email addresses are synthetic.
    client_rows = [
        (1, "00000000001", "Marta Quixeira", "11", "987650001", "marta@example.com"),
        (
            2,
            "00000000002",
            " MARTA QUÍXERA",
            "11",
            "98765-0001",
            None,
        ),  # missing letter
        (
            3,
            None,
            "Matra Quixeira",
            "11",
            "30001111 / 87650001",
            None,
        ),  # transposed letters, no leading 9
        (
            4,
            "000.000.000-01",
            "Marta Quixeira",
            "11",
            "987650001",
            None,
        ),  # already matched by tax ID
        (
            5,
            None,
            "Marta Quixeira",
            "11",
            "987650002",
            "MARTA@example.com",
        ),  # already matched by email
        (
            6,
            None,
            "Marta Quixeira",
            "11",
            "912341234",
            None,
        ),  # same name, different person
        (7, None, "Bruno Quixeira", "11", "987650001", None),  # same household
        (
            8,
            None,
            "Ivo Trancoso",
            "11",
            "999999999",
            None,
        ),  # placeholder phones are ignored
        (9, None, "Ivo Trancoso", "11", "999999999", None),
        (10, None, None, None, None, None),
        (11, None, "Marta Quixeira\ncollects in person", "11", "987650001", None),
        (None, None, "Marta Quixeira", "11", "987650001", None),
        (
            20,
            None,
            "Ana",
            "11",
            "30002222",
            None,
        ),  # short names and short phones must match exactly
        (21, None, "ANA", "11", "3000-2223", None),
        (22, None, "Anna", "11", "30002222", None),
        (23, None, "Ivo Trancoso", "11", "4321", None),
        (24, None, "Ivo Trancozo", "11", "4321", None),
        (25, None, "Ivo Trancoso", "11", "4322", None),
    ]
    walk_ins = [(n, None, "Walk In", "11", "33330000", None) for n in range(100, 400)]
    matches = identity.find_fuzzy_duplicates(
        sources_of(client=client_rows * 2 + walk_ins)["client"]
    )
    expected = [
        (2, 1, 1, 0),
        (3, 1, 2, 1),
        (11, 1, 0, 0),
        (21, 20, 0, 1),
        (24, 23, 1, 0),
    ]
    expected += [(n, 100, 0, 0) for n in range(101, 400)]
    columns = ("client_id", "earlier_client_id", "name_edits", "phone_edits")
    assert to_multiset(matches, *columns) == dict.fromkeys(expected, 1)


def test_fuzzy_matching_recovers_duplicates_with_masked_keys(
    spark, sample_folder, sources_of
):
    clients_df = from_parquet(spark, sample_folder)["client"].where(
        "client_id IS NOT NULL"
    )
    resolved = clients_df.join(
        identity.resolve_identities(clients_df), "client_id"
    ).toPandas()
    resolved["digits"] = resolved.phone.str.replace("[^0-9]", "", regex=True)
    resolved = resolved[resolved.digits.str.len() >= 8]
    min_client_ids = resolved.groupby(["group_id", "digits"]).client_id.transform("min")
    same_phone_ids = set(resolved.client_id[resolved.client_id > min_client_ids])

    masked = [
        (c.client_id, None, c.client_name, None, c.phone, None)
        for c in clients_df.collect()
    ]
    matches = identity.find_fuzzy_duplicates(
        sources_of(client=masked)["client"]
    ).toPandas()
    assert (
        len(same_phone_ids & set(matches.client_id)) >= 0.95 * len(same_phone_ids) > 0
    )

    # Give each client another client's phone, so any remaining match is a false positive.
    mismatched = [
        (*row[:4], *other_row[4:]) for row, other_row in zip(masked, masked[7:])
    ]
    assert identity.find_fuzzy_duplicates(
        sources_of(client=mismatched)["client"]
    ).isEmpty()


def test_injected_return_anomalies_rank_highest(sources_of):
    headers, movements, invoices = [], [], []
    for txn in range(2000):
        client_id, visit = txn % 100 + 1, txn // 100
        sale_key = {"txn_id": txn, "store_id": 9 if client_id == 2 else txn % 3}
        invoice_key = {"invoice_no": txn, "invoice_series": "1"}
        headers.append(
            make_row("sale_header", **sale_key, **invoice_key, client_id=client_id)
        )
        if visit < 4 or client_id == 1:
            doc = {3: "lost", 4: f"{txn + 3}/1"}.get(client_id, f"{txn}/1")
            movements += [
                make_row(
                    "movement", **sale_key, client_id=client_id, doc=doc, qty_milli=-1
                )
            ] * 2
            if client_id != 2:
                invoices.append(make_row("return_invoice", **sale_key))
    movements += [
        make_row("movement", qty_milli=-1),
        make_row("movement", client_id=0, qty_milli=-1),
    ]
    sources = sources_of(
        sale_header=headers, movement=movements, return_invoice=invoices
    )
    ranked = returns.rank_return_anomalies(sources).toPandas().sort_values("place")
    client_ranks = ranked[ranked.kind == "client"]
    store_ranks = ranked[ranked.kind == "store"]
    assert (
        list(client_ranks.place) == list(range(1, 101))
        and client_ranks.score.is_monotonic_decreasing
    )
    reasons = dict(zip(client_ranks.id[:4], client_ranks.reason))
    assert reasons == {
        1: "many_returns",
        2: "no_invoice",
        3: "no_sale",
        4: "other_buyer",
    }
    assert (client_ranks.score[4:] == 0).all() and client_ranks.reason[4:].isna().all()
    assert (store_ranks.id.iloc[0], store_ranks.without_invoice.iloc[0]) == (9, 4)
