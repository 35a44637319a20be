"""Tests for every severity branch and SMS message format.

Messages are synthetic and expected values are computed by hand.
"""

from __future__ import annotations

import pytest

from tests.support import HOUR, SECOND, T, make_df, image, message, rows, script
from threatflow import SeverityScale
from threatflow.operators import blocking, dimensions, signals, sms
from threatflow.sources import schemas

# Maps (image score, script score, is_inline, is_anomaly) to the expected signal count and
# image, script and SMS severity. "-" means there is no suspicious asset of that kind.
CASES = {
    (0.5, 0.5, False, True): (3, "critical", "critical", "critical"),
    (0.5, 0.5, False, False): (2, "high", "high", "low"),
    (0.9, "-", False, True): (2, "critical", None, "high"),
    (0.9, "-", False, False): (1, "high", None, "high"),
    (0.7, "-", False, True): (2, "medium", None, "medium"),
    (0.69, "-", False, False): (1, "low", None, "low"),
    (None, "-", False, False): (1, "low", None, "low"),
    ("-", 0.9, True, False): (1, None, "critical", "high"),
    ("-", 0.9, False, True): (2, None, "critical", "high"),
    ("-", 0.9, None, False): (1, None, "high", "high"),
    ("-", 0.7, True, False): (1, None, "medium", "medium"),
    ("-", 0.69, False, False): (1, None, "low", "low"),
    ("-", "-", False, True): (None, None, None, "none"),
}
CASE_DOMAINS = [f"case{number}.test" for number in range(len(CASES))]


@pytest.fixture(scope="module")
def snapshot(spark):
    images, scripts, anomalies = [], [], []
    for domain, (image_score, script_score, is_inline, is_anomaly) in zip(
        CASE_DOMAINS, CASES
    ):
        if image_score != "-":
            images.append(image(domain, image_score, [domain], is_suspicious=True))
        if script_score != "-":
            scripts.append(script(domain, script_score, [domain], is_inline))
        anomalies.append({"domain": domain, "is_anomaly": is_anomaly})
    assets_df = dimensions.union_dimensions(
        make_df(spark, schemas.DIM_IMAGES, images),
        make_df(spark, schemas.DIM_SCRIPTS, scripts),
    )
    signals_df = signals.domain_signals(
        assets_df, make_df(spark, schemas.ANOMALIES, anomalies), T
    )
    return spark.createDataFrame(signals_df.toArrow())


def test_every_severity_branch(spark, snapshot):
    messages_df = make_df(
        spark, schemas.SMS, map(message, range(len(CASE_DOMAINS)), CASE_DOMAINS)
    )
    signal_counts = dict(rows(snapshot, "domain", "signal_count"))
    image_severity = dict(
        rows(blocking.block_by_image(snapshot, T), "domain", "severity")
    )
    script_severity = dict(
        rows(blocking.block_by_script(snapshot, T), "domain", "severity")
    )
    sms_severity = dict(
        rows(sms.sms_blocking(messages_df, snapshot, T), "sms_id", "severity")
    )
    assert [
        (
            signal_counts.get(domain),
            image_severity.get(domain),
            script_severity.get(domain),
            sms_severity[sms_id],
        )
        for sms_id, domain in enumerate(CASE_DOMAINS)
    ] == list(CASES.values())


def test_severity_thresholds_are_configurable(snapshot):
    blocks_df = blocking.block_by_image(snapshot, T, SeverityScale(2, 0.95, 0.6))
    severities = dict(rows(blocks_df, "domain", "severity"))
    assert [severities[CASE_DOMAINS[case]] for case in (1, 3, 5)] == [
        "critical",
        "medium",
        "medium",
    ]


def test_sms_domain_matching_across_formats_and_window_boundaries(spark, snapshot):
    bad_domain = CASE_DOMAINS[0]
    texts = [
        f"Go to https://{bad_domain.upper()}/login",
        f"{bad_domain}. ok.test me@{bad_domain}",
        f"www.{bad_domain}",
        "ok.test/a.html",
        "case0 . test http://10.0.0.1/",
        None,
    ]
    received_times = {6: T - HOUR, 7: T - HOUR - SECOND, 8: T, 9: None}
    messages = [
        *map(message, range(6), texts),
        *(message(n, bad_domain, ts) for n, ts in received_times.items()),
    ]

    def get_suspicious_domains(**options):
        decisions_df = sms.sms_blocking(
            make_df(spark, schemas.SMS, messages), snapshot, T, **options
        )
        return dict(rows(decisions_df, "sms_id", "suspicious_domains"))

    expected = {
        0: [bad_domain],
        1: [bad_domain, bad_domain],
        2: None,
        3: None,
        6: [bad_domain],
    }
    assert get_suspicious_domains() == expected
    assert get_suspicious_domains(keep_all=True, strip_www=True) == expected | {
        2: [bad_domain],
        4: None,
        5: None,
    }
