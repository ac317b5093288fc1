"""Each job against SQL stating its expected result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from presswatch.plans import actors, coverage, ingest, layout, map_views, opinions, origins, publishers, quality, serving, trends
from tests.compare import assert_same_rows, duck

CASES = {
    "daily_opinions": (opinions.daily_opinions_job, opinions.DAILY_OPINIONS_SQL),
    "daily_opinions_truncated": (opinions.daily_opinions_truncated_job, opinions.DAILY_OPINIONS_TRUNCATED_SQL),
    "daily_opinions_semi": (opinions.daily_opinions_semi_job, opinions.DAILY_OPINIONS_SEMI_SQL),
    "daily_opinions_by_preset": (opinions.daily_opinions_by_preset_job, opinions.DAILY_OPINIONS_BY_PRESET_SQL),
    "worldwide_opinion": (opinions.worldwide_opinion_job, opinions.WORLDWIDE_OPINION_SQL),
    "country_moving_opinion": (opinions.country_moving_opinion_job, opinions.COUNTRY_MOVING_OPINION_SQL),
    "sliding_opinion_by_country": (opinions.sliding_opinion_by_country_job, opinions.SLIDING_OPINION_BY_COUNTRY_SQL),
    "tone_classes": (map_views.tone_classes_job, map_views.TONE_CLASSES_SQL),
    "countries_in_tone_class": (map_views.countries_in_tone_class_job, map_views.COUNTRIES_IN_TONE_CLASS_SQL),
    "daily_tone_quantiles": (map_views.daily_tone_quantiles_job, map_views.DAILY_TONE_QUANTILES_SQL),
    "daily_max_mentions": (map_views.daily_max_mentions_job, map_views.DAILY_MAX_MENTIONS_SQL),
    "bar_scale": (map_views.bar_scale_job, map_views.BAR_SCALE_SQL),
    "sort_countries": (map_views.sort_countries_job, map_views.SORT_COUNTRIES_SQL),
    "daily_sorted_tones": (map_views.daily_sorted_tones_job, map_views.DAILY_SORTED_TONES_SQL),
    "format_days": (map_views.format_days_job, map_views.FORMAT_DAYS_SQL),
    "mention_geography": (map_views.mention_geography_job, map_views.MENTION_GEOGRAPHY_SQL),
    "day_snapshot": (map_views.day_snapshot_job, map_views.DAY_SNAPSHOT_SQL),
    "opinion_records": (serving.opinion_records_job, serving.OPINION_RECORDS_SQL),
    "opinion_records_v1": (serving.opinion_records_v1_job, serving.OPINION_RECORDS_V1_SQL),
    "recode_countries_fips": (serving.recode_countries_fips_job, serving.RECODE_COUNTRIES_FIPS_SQL),
    "recode_countries_iso": (serving.recode_countries_iso_job, serving.RECODE_COUNTRIES_ISO_SQL),
    "alpha3_to_alpha2": (serving.alpha3_to_alpha2_job, serving.ALPHA3_TO_ALPHA2_SQL),
    "payload_rows": (serving.payload_rows_job, serving.PAYLOAD_ROWS_SQL),
    "events_from_export": (ingest.events_from_export_job, ingest.events_sql("e.Actor1Code = 'USAGOV'")),
    "events_actor_code_or_country": (ingest.events_actor_code_or_country_job, ingest.events_sql(opinions.PRESET_CONDITIONS_SQL["code_or_country"])),
    "events_actor_geo": (ingest.events_actor_geo_job, ingest.events_sql(opinions.PRESET_CONDITIONS_SQL["geo"])),
    "events_actor_name_geo": (ingest.events_actor_name_geo_job, ingest.events_sql(opinions.PRESET_CONDITIONS_SQL["name_geo"])),
    "events_actor_code_or_geo": (ingest.events_actor_code_or_geo_job, ingest.events_sql(opinions.PRESET_CONDITIONS_SQL["code_or_geo"])),
    "events_short": (ingest.events_short_job, ingest.EVENTS_SHORT_SQL),
    "mentions_from_feed": (ingest.mentions_from_feed_job, ingest.MENTIONS_FROM_FEED_SQL),
    "mentions_short": (ingest.mentions_short_job, ingest.MENTIONS_SHORT_SQL),
    "parse_feed_instants": (ingest.parse_feed_instants_job, ingest.PARSE_FEED_INSTANTS_SQL),
    "dedupe_mentions": (ingest.dedupe_mentions_job, ingest.DEDUPE_MENTIONS_SQL),
    "media_domain_conflicts": (quality.media_domain_conflicts_job, quality.MEDIA_DOMAIN_CONFLICTS_SQL),
    "unknown_domains": (quality.unknown_domains_job, quality.UNKNOWN_DOMAINS_SQL),
    "event_coverage": (coverage.event_coverage_job, coverage.EVENT_COVERAGE_SQL),
    "affected_country_opinions": (coverage.affected_country_opinions_job, coverage.AFFECTED_COUNTRY_OPINIONS_SQL),
    "feed_gaps": (quality.feed_gaps_job, quality.FEED_GAPS_SQL),
    "orphan_mentions": (quality.orphan_mentions_job, quality.ORPHAN_MENTIONS_SQL),
    "validate_opinion_cells": (quality.validate_opinion_cells_job, quality.VALIDATE_OPINION_CELLS_SQL),
    "write_mentions_by_date": (layout.write_mentions_by_date_job, ingest.MENTIONS_FROM_FEED_SQL),
    "bucket_events_by_id": (layout.bucket_events_by_id_job, ingest.events_sql("e.Actor1Code = 'USAGOV'")),
    "export_opinions_json": (layout.export_opinions_json_job, opinions.DAILY_OPINIONS_SQL),
    "opinion_measures": (opinions.opinion_measures_job, opinions.OPINION_MEASURES_SQL),
    "clean_media_sources": (publishers.clean_media_sources_job, publishers.CLEAN_MEDIA_SOURCES_SQL),
    "relative_country_tone": (publishers.relative_country_tone_job, publishers.RELATIVE_COUNTRY_TONE_SQL),
    "attribute_publishers": (publishers.attribute_publishers_job, publishers.ATTRIBUTE_PUBLISHERS_SQL),
    "actor_opinions": (actors.actor_opinions_job, actors.ACTOR_OPINIONS_SQL),
    "origin_shifts": (origins.origin_shifts_job, origins.ORIGIN_SHIFTS_SQL),
    "opinion_trend": (trends.opinion_trend_job, trends.OPINION_TREND_SQL),
    "top_countries_daily": (trends.top_countries_daily_job, trends.TOP_COUNTRIES_DAILY_SQL),
    "publisher_concentration": (trends.publisher_concentration_job, trends.PUBLISHER_CONCENTRATION_SQL),
    "event_day_opinions": (trends.event_day_opinions_job, trends.EVENT_DAY_OPINIONS_SQL),
    "arrival_delays": (trends.arrival_delays_job, trends.ARRIVAL_DELAYS_SQL),
    "event_class_opinions": (trends.event_class_opinions_job, trends.EVENT_CLASS_OPINIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    expected = duck(sf001).execute(sql).fetchall()
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("name", ["daily_opinions", "mentions_from_feed", "unknown_domains", "validate_opinion_cells", "opinion_trend", "publisher_concentration", "event_day_opinions", "arrival_delays", "event_class_opinions", "clean_media_sources", "attribute_publishers", "actor_opinions", "origin_shifts", "relative_country_tone", "event_coverage", "affected_country_opinions", "feed_gaps"])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    expected = duck(odd_dir).execute(sql).fetchall()
    assert_same_rows(job(spark, odd_dir).collect(), expected)
