"""Hand-made cases for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from presswatch.functions.text import count_label, shortest_decimal
from presswatch.functions.tones import tone_class, truncate_tone
from presswatch.operators import analytics
from presswatch.operators.filters import actor_preset, filter_events
from presswatch.plans import ingest, map_views, opinions, serving
from tests import fixtures as fx

D1, D2 = dt.date(2017, 1, 1), dt.date(2017, 1, 2)


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9))


@pytest.mark.parametrize("max_event_ids", [10_000, 0])
def test_daily_opinions_counts_every_listing_and_event_row(spark, max_event_ids):
    out = rows_by(
        opinions.daily_opinions(fx.mentions(spark), fx.media(spark), fx.events(spark), max_event_ids=max_event_ids),
        "day",
        "country",
    )
    expected = {
        (D1, "JA"): (1, 7.0),
        (D1, "UK"): (1, -6.0),
        (D1, "US"): (4, 0.55),
        (D2, "FR"): (1, 1.5),
        (D2, "GM"): (1, 1.5),
        (D2, "US"): (1, None),
    }
    assert set(out) == set(expected)
    for key, (n, tone) in expected.items():
        assert out[key].Num_Mentions == n
        assert close(out[key].AvgTone, tone)


def test_truncated_tones_average_whole_numbers(spark):
    out = rows_by(opinions.daily_opinions(fx.mentions(spark), fx.media(spark), fx.events(spark), tone="truncate"), "day", "country")
    assert close(out[(D1, "US")].AvgTone, 0.25)
    assert close(out[(D2, "FR")].AvgTone, 1.0)
    assert out[(D2, "US")].AvgTone is None


def test_semi_join_counts_repeated_event_once(spark):
    out = rows_by(opinions.daily_opinions_semi(fx.mentions(spark), fx.media(spark), fx.events(spark)), "day", "country")
    assert out[(D1, "US")].Num_Mentions == 3
    assert close(out[(D1, "US")].AvgTone, (-3.7 + 0.9 + 2.5) / 3)


def test_presets_select_events_exactly(spark):
    ids = {
        name: sorted(r.GlobalEventID for r in filter_events(fx.events(spark), actor_preset(name)).collect())
        for name in ("code", "code_or_country", "geo", "name_geo", "code_or_geo")
    }
    assert ids == {
        "code": [1, 2, 2],
        "code_or_country": [1, 2, 2, 3],
        "geo": [4, 5],
        "name_geo": [4],
        "code_or_geo": [1, 2, 2, 4, 5],
    }


def test_by_preset_equals_one_preset_at_a_time(spark):
    m, s, e = fx.mentions(spark), fx.media(spark), fx.events(spark)
    together = rows_by(opinions.daily_opinions_by_preset(m, s, e), "preset", "day", "country")
    for name in ("code", "geo", "code_or_geo"):
        alone = rows_by(opinions.daily_opinions(m, s, e, condition=actor_preset(name)), "day", "country")
        mine = {k[1:]: v for k, v in together.items() if k[0] == name}
        assert set(mine) == set(alone)
        for k in alone:
            assert mine[k].Num_Mentions == alone[k].Num_Mentions and close(mine[k].AvgTone, alone[k].AvgTone)


def test_worldwide_opinion_closed_and_open_ranges(spark):
    args = (fx.mentions(spark), fx.media(spark), fx.events(spark), 20170101000000, 20170102000000)
    closed = rows_by(opinions.worldwide_opinion(*args), "country")
    assert {k: (v.Num_Mentions, round(v.AvgTone, 9)) for k, v in closed.items()} == {
        ("US",): (4, -0.1),
        ("UK",): (1, -6.0),
        ("JA",): (1, 7.0),
        ("FR",): (1, 1.5),
        (None,): (2, 4.5),
    }
    opened = rows_by(opinions.worldwide_opinion(*args, closed="neither"), "country")
    assert (opened[("US",)].Num_Mentions, round(opened[("US",)].AvgTone, 9)) == (2, 1.7)
    assert ("FR",) not in opened


def test_country_moving_opinion_windows(spark):
    out = rows_by(
        opinions.country_moving_opinion(fx.mentions(spark), fx.media(spark), fx.events(spark), "US", 20170101000000, 20170102000000),
        "Date",
    )
    got = {k[0]: (v.NumberOfMentions, None if v.AvgDocTone is None else round(v.AvgDocTone, 9)) for k, v in out.items()}
    assert got == {
        dt.datetime(2016, 12, 31, 12): (1, -3.7),
        dt.datetime(2017, 1, 1, 0): (3, -0.1),
        dt.datetime(2017, 1, 1, 12): (3, 1.7),
        dt.datetime(2017, 1, 2, 0): (1, None),
    }
    assert sum(n for n, _ in got.values()) == 2 * 4


def test_country_mentions_carry_their_events(spark):
    out = opinions.country_mentions(fx.mentions(spark), fx.media(spark), fx.events(spark), "US", 20170101000000, 20170102000000).collect()
    sizes = sorted((r.GlobalEventID, len(r.events)) for r in out)
    assert sizes == [(1, 1), (1, 1), (1, 1), (2, 2)]
    assert all(e.Actor1Code == "USAGOV" for r in out for e in r.events)


def test_sliding_windows_count_each_row_twice(spark):
    m, s, e = fx.mentions(spark), fx.media(spark), fx.events(spark)
    cells = opinions.daily_opinions(m, s, e)
    windows = opinions.sliding_opinion_by_country(m, s, e)
    total = cells.agg(F.sum("Num_Mentions")).first()[0]
    assert windows.agg(F.sum("Num_Mentions")).first()[0] == 2 * total
    assert all(r.window_end - r.window_start == dt.timedelta(hours=24) for r in windows.collect())


def test_payload_merges_or_keeps_first_on_collisions(spark):
    cells = opinions.daily_opinions(fx.mentions(spark), fx.media(spark), fx.events(spark))
    merged = serving.opinion_payload(cells, fx.codes(spark), D1, D2, system="iso").first()
    assert merged.Frequency["20170101"]["XXX"] == 2
    assert close(merged.Tone["20170101"]["XXX"], 0.5)
    first = serving.opinion_payload_api(cells, fx.codes(spark), D1, D2).first()
    assert first.Frequency["20170101"]["XXX"] == 1 and close(first.Tone["20170101"]["XXX"], 7.0)
    fips = serving.opinion_payload(cells, fx.codes(spark), D1, dt.date(2017, 1, 3)).first()
    assert fips.Frequency == {"20170101": {"GBR": 1, "JPN": 1, "USA": 4}, "20170102": {"FRA": 1, "DEU": 1, "USA": 1}}
    assert fips.Tone["20170102"]["USA"] is None


def test_empty_range_gives_empty_maps(spark):
    cells = opinions.daily_opinions(fx.mentions(spark), fx.media(spark), fx.events(spark))
    empty = serving.opinion_payload(cells, fx.codes(spark), dt.date(2020, 1, 1), dt.date(2020, 1, 2)).first()
    assert empty.Frequency == {} and empty.Tone == {}
    assert serving.opinion_records(cells, "20200101", "20200102").count() == 0
    with pytest.raises(ValueError):
        serving.opinion_records(cells, "20170230", "20170301")


def test_cells_without_mentions_have_no_tone(spark):
    cells = spark.createDataFrame([(20170101, "USA", 0, 1.5), (20170101, "FRA", 2, 3.0)], "Day int, Country string, Mention long, Avg double")
    payload = serving.opinion_payload_v1(cells, fx.codes(spark), 20170101, 20170102).first()
    assert payload.Frequency == {"20170101": {"US": 0, "FR": 2}}
    assert payload.Tone["20170101"].get("US") is None and payload.Tone["20170101"]["FR"] == 3.0


def test_payload_round_trip(spark):
    cells = opinions.daily_opinions(fx.mentions(spark), fx.media(spark), fx.events(spark))
    payload = serving.opinion_payload(cells, fx.codes(spark), D1, dt.date(2017, 1, 3))
    rows = serving.payload_rows(payload)
    again = serving.nest_payload(rows.withColumnRenamed("frequency", "count")).first()
    assert again.Frequency == payload.first().Frequency
    assert again.Tone == payload.first().Tone
    decoded = rows_by(serving.decode_payload(serving.payload_json(payload), "20170101", "Frequency"), "country")
    assert {k[0]: v.value for k, v in decoded.items()} == {"GBR": 1.0, "JPN": 1.0, "USA": 4.0}
    assert serving.decode_payload(serving.payload_json(payload), "20170101", "frequency").count() == 0
    bad = spark.createDataFrame([("{not json",)], "payload string")
    assert serving.decode_payload(bad, "20170101", "Tone").count() == 0


def test_recoding_reads_codes_as_fips_or_iso(spark):
    df = spark.createDataFrame([("GM",), ("UK",), ("AS",), ("OS",), (" US",), ("us",), (None,)], "FIPSCountryCode string")
    fips = {r.FIPSCountryCode: r.alpha3 for r in serving.recode_countries(df, fx.codes(spark), "fips").collect()}
    iso = {r.FIPSCountryCode: r.alpha3 for r in serving.recode_countries(df, fx.codes(spark), "iso").collect()}
    assert fips == {"GM": "DEU", "UK": "GBR", "AS": "AUS", "OS": "XXX", " US": "USA", "us": "XXX", None: "XXX"}
    assert iso == {"GM": "GMB", "UK": "XXX", "AS": "ASM", "OS": "XXX", " US": "USA", "us": "XXX", None: "XXX"}
    cells = spark.createDataFrame([("USA",), ("usa",), ("USA ",), ("XXX",), (None,)], "Country string")
    a2 = {r.Country: r.alpha2 for r in serving.alpha3_to_alpha2(cells, fx.codes(spark)).collect()}
    assert a2 == {"USA": "US", "usa": "XX", "USA ": "XX", "XXX": "XX", None: "XX"}


def test_tone_classes_and_truncation(spark):
    df = spark.createDataFrame([(v,) for v in (-11.0, -6.0001, -6.0, -0.1, 0.0, 2.0, 7.0, 11.0, None, -3.7, 0.9, 2.5)], "t double")
    got = df.select("t", tone_class("t").alias("k"), truncate_tone("t").alias("tr")).collect()
    assert [r.k for r in got] == [0, 0, 1, 1, 2, 3, 4, 4, None, 1, 2, 3]
    assert [r.tr for r in got][-3:] == [-3.0, 0.0, 2.0]


def test_legend_pairs_fixed_edges(spark):
    edges = spark.createDataFrame([(None, i, e) for i, e in enumerate((-10, -6, 0, 2, 7, 10))] + [(D1, i, 3) for i in range(6)], "day date, i int, edge bigint")
    out = {(r.day, r.i): r.label for r in analytics.pair_class_edges(edges).collect()}
    assert [out[(None, i)] for i in range(5)] == ["-10 : -7", "-6 : -1", "0 : 1", "2 : 6", "7 : 10"]
    assert [out[(D1, i)] for i in range(5)] == ["3 : 2", "3 : 2", "3 : 2", "3 : 2", "3"]


def test_labels_use_shortest_decimal_text(spark):
    values = [-0.4612, 7.0, 1e-05, 0.1 + 0.2, 123456789.5, -2.5e-7, None]
    df = spark.createDataFrame([(v,) for v in values], "t double")
    texts = [r.s for r in df.select(shortest_decimal("t").alias("s")).collect()]
    assert texts == ["-0.4612", "7", "0.00001", "0.30000000000000004", "123456789.5", "-0.00000025", None]
    assert all(t is None or float(t) == v for t, v in zip(texts, values))
    counts = spark.createDataFrame([(32445,), (5,), (1234567,)], "n long")
    assert [r.c for r in counts.select(count_label("n").alias("c")).collect()] == ["32,445", "5", "1,234,567"]


def test_map_frames_cover_the_universe(spark):
    cells = opinions.daily_opinions(fx.mentions(spark), fx.media(spark), fx.events(spark))
    frames = rows_by(serving.map_frames(cells, fx.codes(spark), D1, dt.date(2017, 1, 3)), "day", "alpha3")
    universe = ["AUS", "DEU", "FRA", "GBR", "GMB", "JPN", "USA"]
    assert sorted(k[1] for k in frames if k[0] == D1) == universe
    usa = frames[(D1, "USA")]
    assert (usa["count"], usa.tone_class, usa.bar, usa.count_label, usa.label) == (4, 2, 1.0, "4", "USA, 0.55")
    aus = frames[(D1, "AUS")]
    assert (aus["count"], aus.tone, aus.tone_class, aus.label, aus.count_label, aus.bar) == (None, None, None, "AUS, N/A", None, None)
    assert [frames[(D1, c)].rank for c in universe] == list(range(1, 8))


def test_map_views_over_cells(spark):
    cells = opinions.daily_opinions(fx.mentions(spark), fx.media(spark), fx.events(spark))
    bars = rows_by(map_views.bar_scale(cells), "day", "country")
    assert bars[(D1, "US")].bar == 1.0 and bars[(D1, "JA")].bar == 0.25
    pos = rows_by(map_views.sort_countries(cells), "day", "country")
    assert [pos[(D1, c)].position for c in ("JA", "UK", "US")] == [1, 2, 3]
    tones = rows_by(map_views.daily_sorted_tones(cells), "day")
    assert tones[(D2,)].tones == [1.5, 1.5]
    share = rows_by(map_views.mention_geography(cells, D1, D2), "day", "country")
    assert math.isclose(sum(r.share for r in share.values()), 1.0)
    days = rows_by(map_views.format_days(cells), "day")
    assert (days[(D1,)].day_key, days[(D1,)].heading) == ("20170101", "Sun Jan 01 2017")


def test_events_day_is_null_when_impossible(spark):
    out = rows_by(ingest.events_short(fx.events(spark)), "GlobalEventID")
    assert out[(4,)].Day is None and out[(1,)].Day == D1


def test_measures_split_and_first_row(spark):
    cells = opinions.daily_opinions(fx.mentions(spark), fx.media(spark), fx.events(spark))
    long = analytics.project_measures(cells)
    assert long.count() == 2 * cells.count()
    us = {r.measure: r.value for r in long.where((F.col("day") == D1) & (F.col("country") == "US")).collect()}
    assert us["Num_Mentions"] == 4.0 and close(us["AvgTone"], 0.55)
    first = analytics.first_row(cells, "day", "country").collect()
    assert [(r.day, r.country) for r in first] == [(D1, "JA")]


def test_fill_countries_gives_every_day_every_country(spark):
    from presswatch.operators.countries import fill_countries, map_universe

    universe = map_universe(fx.codes(spark)).first().universe
    assert universe == ["AUS", "DEU", "FRA", "GBR", "GMB", "JPN", "USA"]
    days = spark.createDataFrame([(D1,), (D2,)], "day date")
    grid = fill_countries(days, map_universe(fx.codes(spark))).collect()
    assert sorted((r.day, r._pos, r.alpha3) for r in grid) == sorted((d, k, c) for d in (D1, D2) for k, c in enumerate(universe))


def test_stored_tables_read_in_any_format(spark, scratch_dir):
    from presswatch import schemas
    from presswatch.sources.tables import read_stored

    cells = opinions.daily_opinions(fx.mentions(spark), fx.media(spark), fx.events(spark))
    cells.write.json(f"{scratch_dir}/cells")
    back = read_stored(spark, f"{scratch_dir}/cells", "json", schemas.OPINIONS).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, cells.collect()), key=repr)


def test_records_serve_as_one_json_array(spark, scratch_dir):
    cells = opinions.daily_opinions(fx.mentions(spark), fx.media(spark), fx.events(spark))
    serving.write_text(serving.records_json(serving.opinion_records(cells, "20170101", "20170103")), f"{scratch_dir}/records")
    (line,) = spark.read.text(f"{scratch_dir}/records").collect()
    records = json.loads(line.value)
    assert len(records) == 6
    assert all(list(r) == ["day", "country", "Num_Mentions", "AvgTone"] for r in records)
    nothing = serving.records_json(serving.opinion_records(cells, "20200101", "20200102"))
    assert json.loads(nothing.first().json) == []


def test_json_keeps_fields_without_a_value(spark):
    from presswatch import schemas

    cells = spark.createDataFrame([(D1, None, 2, None), (D1, "US", 1, 0.5)], schemas.OPINIONS)
    records = json.loads(serving.records_json(cells).first().json)
    assert {"day": D1.isoformat(), "country": None, "Num_Mentions": 2, "AvgTone": None} in records
    ranged = serving.opinion_payload(cells, fx.codes(spark), D1, D2)
    payload = json.loads(serving.payload_json(ranged).first().payload)
    key = D1.strftime("%Y%m%d")
    assert payload["Frequency"][key] == {"XXX": 2, "USA": 1} and payload["Tone"][key]["USA"] == 0.5
    empty = serving.opinion_payload(cells, fx.codes(spark), D2, D2)
    assert json.loads(serving.payload_json(empty).first().payload) == {"Frequency": {}, "Tone": {}}


def test_legend_ignores_cells_without_a_day(spark):
    from presswatch import schemas
    from presswatch.plans import map_views

    dated = spark.createDataFrame([(D1, "US", 1, 0.5), (D1, "FR", 1, -3.5)], schemas.OPINIONS)
    undated = spark.createDataFrame([(None, "US", 1, -4.0)], schemas.OPINIONS)
    want, got = (sorted(map(repr, map_views.tone_class_legend(c).collect())) for c in (dated, dated.union(undated)))
    assert got == want
