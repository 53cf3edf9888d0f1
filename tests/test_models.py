"""Tests for the models, using held-out rows and synthetic data with known structure."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, substring_index, when

from tests.builders import day, frame, news, make_tone_label, series
from tests.compare import assert_same_rows, to_records, get_sample_dir, values
from tickerlake.functions.tone import extract_ticker_clauses, tone
from tickerlake.models import categories, rated_tone, segments, topics, volume_forecast
from tickerlake.operators.mentions import compute_sentiment_index
from tickerlake.queries import models
from tickerlake.queries.shared_sql import ARTICLES_CTE, PRICED_BARS_CTE
from tickerlake.sources.inputs import read_input


def test_category_classifier_beats_majority_baseline_and_matches_saved_model(
    spark, inputs, sql, tmp_path
):
    history = read_input(spark, inputs, "news_history")
    model_path = str(tmp_path / "model")
    run = categories.train_and_evaluate(history, model_path, day("2025-12-01"))
    statement = f"""
        WITH {ARTICLES_CTE}
        SELECT link, nullif(lower(nfc_normalize(category)), '') AS label,
            CASE WHEN label IS NULL THEN 'unlabelled' WHEN news_day < '2025-12-01' THEN 'train'
                ELSE 'test' END AS split
        FROM articles WHERE title IS NOT NULL
    """
    rows = to_records(run.predictions)
    columns = ("link", "label", "split")
    assert values(rows, *columns) == values(sql(inputs, statement), *columns)

    train_label_counts = Counter(
        row["label"] for row in rows if row["split"] == "train"
    )
    held_out = [row for row in rows if row["split"] == "test"]
    baseline = np.mean(
        [row["label"] == train_label_counts.most_common(1)[0][0] for row in held_out]
    )
    assert run.accuracy == pytest.approx(
        np.mean([r["label"] == r["predicted"] for r in held_out])
    )
    assert run.accuracy >= baseline + 0.3
    assert {row["predicted"] for row in rows} <= train_label_counts.keys()
    reloaded = categories.predict_with_saved(
        model_path, run.predictions.select("link", "title")
    )
    assert values(reloaded, "link", "predicted") == values(rows, "link", "predicted")


@pytest.mark.parametrize(("category", "predicted"), [("AGRO", "agro"), ("", None)])
def test_category_classifier_handles_one_or_zero_labels(
    spark, tmp_path, category, predicted
):
    rows = [news(1, "", "2025-01-01", category=category), news(2, "123", "2025-12-02")]
    run = categories.train_and_evaluate(
        frame(spark, "news_history", rows), str(tmp_path / "model"), day("2025-12-01")
    )
    assert values(run.predictions, "predicted") == [(predicted,)] * 2


def make_synthetic_word(number):
    return "zz" + "".join("abcdefghij"[int(digit)] for digit in str(number))


def test_category_classifier_distinguishes_thousands_of_labels(spark, tmp_path):
    rows = [
        {
            "title": f"{make_synthetic_word(n)} {make_synthetic_word(n // 9)}x",
            "label": f"{n}",
        }
        for n in range(9000)
    ]
    examples = frame(spark, "title string, label string", rows)
    predictions = categories.predict(
        categories.train(examples, str(tmp_path / "model")), examples
    )
    assert predictions.filter("predicted = label").count() == len(rows)


def test_forecast_trains_only_on_observed_bars(spark):
    doubling_bars = [
        row | {"volume": 2 ** row["bar_id"]} for row in series(1, "A", [1.0] * 24)
    ]
    features = volume_forecast.build_volume_features(
        frame(spark, "quote_history", doubling_bars)
    )
    model = volume_forecast.train(features)
    assert model.summary.numInstances == 4
    for row in to_records(volume_forecast.forecast(model, features)):
        assert row["predicted"] == pytest.approx(row["actual"])


def test_forecast_beats_naive_baseline_without_lookahead(spark, inputs, sql, tmp_path):
    history = read_input(spark, inputs, "quote_history")
    model_path = str(tmp_path / "model")
    start = day("2025-07-01")
    change_date = day("2025-09-01")
    run = volume_forecast.train_and_evaluate(history, model_path, start)
    statement = f"""
        WITH {PRICED_BARS_CTE}
        SELECT symbol, trade_date, ln(volume) AS actual, ln(lag(volume) OVER days) AS naive
        FROM current_bars WHERE volume > 0
        WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
        QUALIFY trade_date >= '{start}' AND row_number() OVER days > 20
    """
    assert_same_rows(run.forecasts.drop("predicted"), sql(inputs, statement))
    squared_errors = [
        (row["predicted"] - row["actual"]) ** 2 for row in to_records(run.forecasts)
    ]
    assert run.model_error == pytest.approx(math.sqrt(np.mean(squared_errors)))
    assert run.model_error <= 0.97 * run.naive_error

    scale = when(col("trade_date") >= change_date, 50).otherwise(1)
    perturbed_history = history.withColumn("volume", col("volume") * scale)
    perturbed_forecasts = volume_forecast.forecast_with_saved(
        model_path, perturbed_history, start
    )
    on_or_before_change = col("trade_date") <= change_date
    assert_same_rows(
        perturbed_forecasts.filter(on_or_before_change).drop("actual"),
        run.forecasts.filter(on_or_before_change).drop("actual"),
    )


def test_forecast_falls_back_to_naive_without_training_data(spark, tmp_path):
    history = frame(spark, "quote_history", series(1, "A", [1.0] * 22))
    run = volume_forecast.train_and_evaluate(
        history, str(tmp_path / "model"), day("2020-01-01")
    )
    assert values(run.forecasts, "predicted") == [(pytest.approx(math.log(100)),)] * 2


def test_symbol_clusters_have_low_within_cluster_variance(spark, inputs, sql):
    rows = to_records(models.cluster_symbols(spark, inputs))
    clusters = np.array([row.pop("cluster") for row in rows])
    statement = f"""
        WITH {PRICED_BARS_CTE}
        SELECT symbol, median(move) AS movement, avg(ln(close * volume)) AS liquidity
        FROM (
            SELECT *,
                abs(ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date))) AS move
            FROM priced_bars WHERE volume > 0
        )
        GROUP BY symbol HAVING count(*) >= 30
    """
    assert_same_rows(rows, sql(inputs, statement))
    points = np.array([[row["movement"], row["liquidity"]] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert distances[np.arange(len(points)), clusters].sum() <= (points**2).sum() / 2
    assert (np.diff(centroids[:, 1]) >= 0).all()


def test_identical_symbols_share_one_cluster(spark):
    closes = [1.0] * 30
    history = frame(
        spark, "quote_history", series(1, "A", closes) + series(99, "B", closes)
    )
    assert values(segments.cluster_symbols(history), "cluster") == [(0,), (0,)]


def test_topics_recover_synthetic_themes_despite_boilerplate(spark):
    themes = {
        "safra soja plantio colheita grãos": "Agro",
        "gado carne pasto abate frigorífico": "Agro",
        "juros inflação câmbio crédito dívida": "Economia",
        "chip nuvem dados rede servidor": None,
    }
    boilerplate = [
        "segundo analistas ouvidos hoje",
        "entenda ponto por ponto aqui agora",
    ]
    rng = random.Random(1)
    rows = [
        {
            "theme": theme,
            "category": category,
            "title": " para ".join([*rng.sample(theme.upper().split(), 4), phrase]),
        }
        for theme, category in themes.items()
        for phrase in boilerplate * 30
    ]
    rows += [{"title": title} for title in (None, "", "para 123")]
    headlines = frame(spark, "theme string, category string, title string", rows)
    terms_by_theme = defaultdict(set)
    for row in to_records(topics.assign_topics(headlines, ["category"], 4)):
        terms_by_theme[row["theme"]].add(
            row["top_terms"] and frozenset(row["top_terms"].split())
        )
    assert terms_by_theme == {
        None: {None},
        **{theme: {frozenset(theme.split())} for theme in themes},
    }


def test_every_title_with_tokens_gets_a_topic_with_large_vocabulary(spark):
    titles = [
        f"{make_synthetic_word(2 * i)} {make_synthetic_word(2 * i + 1)}"
        for i in range(9000)
    ]
    headlines = frame(
        spark, "category string, title string", [{"title": t} for t in titles]
    )
    assignments = topics.assign_topics(headlines, ["category"], 3)
    assert assignments.dropna(subset=["topic", "top_terms"]).count() == len(titles)


def test_each_symbol_gets_the_tone_of_its_own_clause(spark):
    tones_by_title = {
        "AAAA3 dispara e BBBB4 despenca": (1.0, -1.0),
        "Alfa (AAAA3) cai, enquanto Beta Sul (BBBB4) troca diretoria": (-1.0, 0.0),
        "Alfa (AAAA3) e Beta (BBBB4) sobem": (1.0, 1.0),
        "AAAA3, como BBBB4, sobe e analistas pedem cautela": (0.75, 0.75),
    }
    rows = [
        news(i, title, f"2025-10-0{i}") for i, title in enumerate(tones_by_title, 1)
    ]
    watchlist = frame(
        spark, "watchlist", [{"symbol": "AAAA3.SA"}, {"symbol": "BBBB4.SA"}]
    )
    index = compute_sentiment_index(frame(spark, "news_history", rows), watchlist)
    tones = [tone for *_, tone in values(index, "news_day", "symbol", "sentiment")]
    assert tones == [tone for pair in tones_by_title.values() for tone in pair]


def test_clause_tone_matches_manual_labels_better_than_title_tone(spark):
    ratings = spark.read.parquet(
        f"{get_sample_dir('sf0.01')}/tone_labels.parquet"
    ).dropna()
    ticker_clauses = extract_ticker_clauses("title", substring_index("symbol", ".", 1))
    sign_matches = ratings.filter("tone <> 0").select(
        *(
            (signum(tone(text)) == col("tone")).cast("int")
            for text in (ticker_clauses, "title")
        )
    )
    clause_accuracy, title_accuracy = np.mean(sign_matches.collect(), axis=0)
    assert clause_accuracy > max(0.75, title_accuracy + 0.05)


def test_consensus_uses_most_frequent_rating_and_breaks_ties_by_latest(spark):
    rows = [
        make_tone_label(1, "a", 1),
        make_tone_label(2, "a", 1),
        *[make_tone_label(3, "a", -1)] * 3,
    ]
    rows += [
        make_tone_label(4, "b", 1),
        make_tone_label(5, "b", 0),
        make_tone_label(6, "b", None),
        make_tone_label(7, None, 1),
    ]
    consensus = rated_tone.get_consensus_ratings(frame(spark, "tone_labels", rows))
    assert values(consensus, "title", "rated") == [("a", 1), ("b", 0)]


def test_tone_model_beats_lexicon_on_test_split(spark, inputs):
    held_out = to_records(
        models.predict_headline_tone(spark, inputs).filter("split = 'test'")
    )
    model_accuracy, lexicon_accuracy = (
        np.mean([row[name] == row["rated"] for row in held_out])
        for name in ("predicted", "lexicon")
    )
    assert len(held_out) > 300 and model_accuracy > max(0.75, lexicon_accuracy)


def test_weekly_topic_shares_cover_every_article(spark, small_inputs, sql):
    by_week = models.headline_topics(spark, small_inputs).groupBy("week_start")
    statement = f"""
        WITH {ARTICLES_CTE}
        SELECT date_trunc('week', news_day)::DATE AS week_start, count(*) AS count, 1e0 AS share
        FROM articles GROUP BY 1
    """
    totals = by_week.agg(
        F.sum("article_count").alias("count"), F.sum("share").alias("share")
    )
    assert_same_rows(totals, sql(small_inputs, statement))


def test_sentiment_index_counts_each_article_once_per_symbol(spark):
    rows = [
        news(1, "AAAA3 sobe com BBBB4 e AAAA3", "2025-10-01"),
        news(2, "AAAA3 despenca", "2025-10-02", link=news(1, None, None)["link"]),
        *[news(3, "AAAA3 troca diretoria", "2025-10-01T23:59")] * 2,
        news(4, "AAAA3 cai", "2025-10-07"),
        news(5, "AAAA3 não avança", "2025-10-08"),
        news(6, "CCCC3 sobe", "2025-10-08"),
        news(7, None, "2025-10-08"),
    ]
    watchlist = frame(
        spark, "watchlist", [{"symbol": "AAAA3.SA"}, {"symbol": "BBBB4.SA"}]
    )
    index = compute_sentiment_index(frame(spark, "news_history", rows), watchlist)
    assert values(index, *index.columns) == [
        ("AAAA3.SA", day("2025-10-01"), 2, 1, 0, 0.5, 0.5),
        ("AAAA3.SA", day("2025-10-07"), 1, 0, 1, -1.0, 0.0),
        ("AAAA3.SA", day("2025-10-08"), 1, 0, 1, -1.0, -1.0),
        ("BBBB4.SA", day("2025-10-01"), 1, 1, 0, 1.0, 1.0),
    ]
