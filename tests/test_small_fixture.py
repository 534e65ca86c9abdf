"""Core analyses on a ten-row fixture with known answers, and dirty rows."""

from __future__ import annotations

import pytest

from incidentlens.plans import core, ingest, quality
from tests.fixtures import CLEAN, HEADER, feed_rows


def rows_of(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def feed(spark):
    return feed_rows(spark, [HEADER, *CLEAN])


def test_counts(feed):
    assert rows_of(core.incidents_by_country(feed), "country", "incidents") == sorted(
        [("Brazil", 4), ("New Zealand", 2), ("UK", 4)], key=repr)
    assert rows_of(core.incidents_by_attack_type(feed), "attack_type", "incidents") == sorted(
        [("DDoS", 6), ("Malware", 3), ("Phishing", 1)], key=repr)
    assert rows_of(core.value_occurrences(feed), "value", "occurrences") == [("Brazil", 4)]
    assert core.value_occurrences(feed, "Peru").count() == 0
    assert rows_of(core.max_affected_users_by_year(feed), "year", "max_affected_users") == [(2015, 700), (2016, 600), (2017, 200)]


def test_means(feed):
    got = {r["vulnerability"]: (round(r["avg_resolution_hours"], 2), r["incidents"]) for r in core.resolution_by_vulnerability(feed).collect()}
    assert got == {"Weak Passwords": (14.0, 4), "Zero-day": (24.17, 6)}
    got = {r["target_industry"]: (round(r["avg_affected_users"], 2), round(r["avg_loss"], 2)) for r in core.impact_by_industry(feed).collect()}
    assert got == {"Banking": (400.0, 14.0), "IT": (200.0, 13.1)}
    got = {(r["country"], r["attack_type"]): (round(r["avg_resolution_hours"], 2), round(r["total_loss"], 2), r["incidents"])
           for r in core.resolution_and_loss_by_country_attack(feed).collect()}
    assert got == {
        ("Brazil", "DDoS"): (15.0, 60.0, 3), ("Brazil", "Malware"): (40.0, 5.5, 1),
        ("New Zealand", "Malware"): (5.5, 10.0, 2), ("UK", "DDoS"): (18.33, 60.0, 3), ("UK", "Phishing"): (50.0, 0.0, 1),
    }


def test_rankings_with_ties(feed):
    got = {r["attack_type"]: (r["country"], round(r["avg_loss"], 2)) for r in core.top_loss_country_by_attack_type(feed).collect()}
    # Brazil ties with UK on DDoS; Phishing has no positive mean.
    assert got == {"DDoS": ("Brazil", 20.0), "Malware": ("Brazil", 5.5)}
    got = {r["country"]: (r["defense"], round(r["avg_resolution_hours"], 2)) for r in core.best_defense_by_country(feed).collect()}
    # Antivirus ties with Firewall for Brazil.
    assert got == {"Brazil": ("Antivirus", 15.0), "New Zealand": ("Firewall", 5.5), "UK": ("Antivirus", 12.5)}


def test_patterns(feed):
    got = rows_of(core.top_attack_patterns_by_year(feed), "year", "rank", "attack_type", "vulnerability", "incidents")
    assert got == sorted([
        (2015, 1, "DDoS", "Zero-day", 2), (2015, 2, "DDoS", "Weak Passwords", 1), (2015, 3, "Malware", "Weak Passwords", 1),
        (2016, 1, "DDoS", "Zero-day", 2), (2016, 2, "Malware", "Weak Passwords", 1), (2017, 1, "DDoS", "Weak Passwords", 1),
    ], key=repr)
    legacy = rows_of(core.top_attack_patterns_legacy(feed), "year", "rank", "attack_type", "vulnerability", "incidents")
    # Keys with a space are lost; tied counts collapse to the greatest pair.
    assert legacy == sorted([
        (2015, 1, "DDoS", "Zero-day", 2), (2015, 2, "Phishing", "Zero-day", 1), (2016, 1, "DDoS", "Zero-day", 2),
    ], key=repr)


def test_trends(feed):
    got = {(r["country"], r["attack_type"]): (r["first_year"], r["last_year"], r["incidents"], r["first_count"], r["last_count"],
                                              r["growth_pct"], r["direction"], [tuple(y) for y in r["yearly"]])
           for r in core.attack_trends(feed).collect()}
    assert got == {
        ("Brazil", "DDoS"): (2015, 2017, 3, 2, 1, -50.0, "▼", [(2015, 2), (2017, 1)]),
        ("New Zealand", "Malware"): (2015, 2016, 2, 1, 1, 0.0, "▲", [(2015, 1), (2016, 1)]),
        ("UK", "DDoS"): (2015, 2016, 3, 1, 2, 100.0, "▲", [(2015, 1), (2016, 2)]),
    }
    legacy = {(r["country"], r["attack_type"]) for r in core.attack_trends_legacy(feed).collect()}
    assert legacy == {("Brazil", "DDoS"), ("UK", "DDoS")}


def _with(spark, change):
    first = list(CLEAN[0])
    change(first)
    return feed_rows(spark, [HEADER, first, *CLEAN[1:]])


def test_bad_hours_left_out_only_where_read(spark):
    feed = _with(spark, lambda r: r.__setitem__(9, "n/a"))
    assert {r["country"]: r["incidents"] for r in core.incidents_by_country(feed).collect()}["Brazil"] == 4
    by_vuln = {r["vulnerability"]: r["incidents"] for r in core.resolution_by_vulnerability(feed).collect()}
    assert by_vuln["Zero-day"] == 5


def test_fractional_hours_count_only_for_patterns(spark):
    feed = _with(spark, lambda r: r.__setitem__(9, "1.5"))
    patterns = {(r["year"], r["attack_type"], r["vulnerability"]): r["avg_resolution_hours"] for r in core.top_attack_patterns_by_year(feed).collect()}
    assert patterns[(2015, "DDoS", "Zero-day")] == pytest.approx((1.5 + 20) / 2)
    assert {r["vulnerability"]: r["incidents"] for r in core.resolution_by_vulnerability(feed).collect()}["Zero-day"] == 5


def test_padded_key_and_blank_key(spark):
    feed = feed_rows(spark, [HEADER, *CLEAN, ["\t Brazil\x01 ", "2015", "DDoS"], ["  ", "2015", "DDoS"], ["Brazil ", "2015"]])
    got = {r["country"]: r["incidents"] for r in core.incidents_by_country(feed).collect()}
    assert got["Brazil"] == 5
    assert got[None] == 1
    assert got["Brazil "] == 1


def test_short_rows_and_empty_rows(spark):
    feed = feed_rows(spark, [HEADER, *CLEAN, ["Chile", "2016", "DDoS"], [], ["Chile"]])
    countries = {r["country"]: r["incidents"] for r in core.incidents_by_country(feed).collect()}
    assert countries["Chile"] == 2 and None not in countries
    types = {r["attack_type"]: r["incidents"] for r in core.incidents_by_attack_type(feed).collect()}
    assert types["DDoS"] == 7
    trends = {(r["country"], r["attack_type"]) for r in core.attack_trends(feed).collect()}
    assert ("Chile", "DDoS") not in trends


def test_invalid_numbers(spark):
    bad = [["Peru", y, "DDoS", "IT", loss, users, "Insider", "Zero-day", "VPN", hours]
           for y, loss, users, hours in [("2030", "-12.30", "-5", "-4"), ("20l9", "1e2", "12,000", "36h"), ("2019.0", "NaN", "1.5e5", "NaN"),
                                         (" 2019 ", " 5.5 ", "2147483648", " 36 "), ("FY2019", "$45.10", "n/a", "999")]]
    feed = feed_rows(spark, [HEADER, *CLEAN, *bad])
    years = {r["year"]: r["max_affected_users"] for r in core.max_affected_users_by_year(feed).collect()}
    assert years[2030] == 0
    assert 2019 not in years
    industry = {r["target_industry"]: r for r in core.impact_by_industry(feed).collect()}
    assert industry["IT"]["avg_affected_users"] == pytest.approx((300 + 50 + 500 + 150 + 0 - 5) / 6)


def test_losses_of_twenty_digits_are_summed_exactly(spark):
    def row(country, loss, hours="10"):
        return [country, "2015", "DDoS", "Banking", loss, "5", "Insider", "Zero-day", "Firewall", hours]

    wide = "12345678901234567890"
    feed = feed_rows(spark, [row("Brazil", wide + ".000002"), row("Brazil", wide + ".000002"), row("UK", wide + ".000001", wide), row("UK", wide + ".000004")])
    assert {r["verdict"] for r in quality.incident_row_validation(feed.where("row_id < 3")).collect()} <= {"ok", "bad_hours"}
    assert core.impact_by_industry(feed).first()["avg_loss"] == pytest.approx(float(wide))
    # The means differ in the seventh place only.
    assert core.top_loss_country_by_attack_type(feed).first()["country"] == "UK"
    assert core.resolution_and_loss_by_country_attack(feed).where("country = 'Brazil'").first()["total_loss"] == pytest.approx(2 * float(wide))
    assert core.top_attack_patterns_by_year(feed).first()["incidents"] == 4
    # The stored table has no room for them, so they are set aside.
    assert {r["reason"] for r in ingest.typed_incident_rows(feed).collect()} <= {"bad_loss", "bad_hours"}
