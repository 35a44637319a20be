"""Tests for parsing domains from URLs and messages. All messages and obfuscations are synthetic."""

from __future__ import annotations

import random
import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_df, image, message, rows
from threatflow.functions import domains
from threatflow.queries.common import Dataset
from threatflow.queries.sms import sms_evasive_domains
from threatflow.sources.inputs import SMS

ADDRESSES = {
    "https://www.Example.test/a?b=1": ("example.test", "example.test"),
    "http://example.test:8080": ("example.test", "example.test"),
    "http://example.test:8080/a": ("example.test:8080", "example.test"),
    "www.example.test": ("www.example.test", "example.test"),
    "www.www.example.test..": ("www.www.example.test..", "www.example.test"),
    "example.test?x=1": ("example.test?x=1", "example.test"),
    "HTTP://Example.test": ("http:", "example.test"),
    " B\xdcCHER.test#top ": (" b\xfccher.test#top ", "b\xfccher.test"),
    "https://www./": ("", None),
    "": ("", None),
    None: (None, None),
}
CHARACTERS = st.sampled_from("ab1-.") | st.characters(codec="utf-8")


def apply_column_function(spark, texts, func):
    df = make_df(spark, {"text": "string"}, ({"text": text} for text in set(texts)))
    return dict(rows(df.select("text", func("text"))))


def reference_domain_tokens(text):
    return [
        match.group()
        for match in re.finditer(domains.DOMAIN_TOKEN_PATTERN, text.lower())
    ]


def test_standard_and_strict_domain_normalization(spark):
    standard = apply_column_function(spark, ADDRESSES, domains.normalize_domain)
    strict = apply_column_function(
        spark, ADDRESSES, lambda text: domains.normalize_domain(text, strict=True)
    )
    assert {
        address: (standard[address], strict[address]) for address in ADDRESSES
    } == ADDRESSES


def test_linear_time_tokenizers_match_reference_regexes(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aabB1--../ \xe9", k=rng.randrange(25)))
        for _ in range(30_000)
    ]
    assert apply_column_function(spark, texts, domains.domain_tokens) == {
        t: reference_domain_tokens(t) for t in texts
    }
    link_pattern = re.compile(r"([A-Za-z0-9.-]+)(/[A-Za-z0-9]+)")
    assert apply_column_function(spark, texts, domains.short_link_tokens) == {
        text: [host.lower() + code for host, code in link_pattern.findall(text)]
        for text in texts
    }


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(CHARACTERS), min_size=20))
def test_domain_tokens_match_reference_on_arbitrary_unicode(spark, texts):
    assert apply_column_function(spark, texts, domains.domain_tokens) == {
        t: reference_domain_tokens(t) for t in texts
    }


def test_adversarial_messages_are_fully_scanned(spark):
    texts = [filler * 100_000 + " end.test" for filler in ("a", "a-", "-", "1.")]
    assert (
        list(apply_column_function(spark, texts, domains.domain_tokens).values())
        == [["end.test"]] * 4
    )


def test_domain_of_any_length_is_a_single_token(spark):
    names = [
        label * count + "bad.test"
        for label in ("aa.", "1.")
        for count in (127, 100_000)
    ]
    assert apply_column_function(spark, names, domains.domain_tokens) == {
        name: [name] for name in names
    }


def reference_deobfuscate(text):
    text = unicodedata.normalize("NFKC", text).lower()
    homoglyphs = dict(zip((0x430, 0x435, 0x43E, 0x440, 0x441), "aeopc"))
    text = text.translate(homoglyphs | dict.fromkeys(range(0x200B, 0x200E)))
    return re.sub(r"\[\.\]|\(dot\)|\N{IDEOGRAPHIC FULL STOP}| \. ", ".", text)


def test_detects_obfuscated_suspect_domains(spark, dataset):
    obfuscated_texts = [
        "go bad[.]test",
        "BAD(DOT)TEST",
        "bad . test",
        "bad\N{HALFWIDTH IDEOGRAPHIC FULL STOP}test",
        "b\N{CYRILLIC CAPITAL LETTER A}d.test",
        "ba\N{ZERO WIDTH SPACE}d[\N{ZERO WIDTH JOINER}.]test",
        "\N{FULLWIDTH LATIN SMALL LETTER B}ad\N{FULLWIDTH FULL STOP}test",
    ]
    negative_texts = [
        "bad.test",
        "bad.test or bad[.]test",
        "good[.]test",
        "bad[[.]]test",
        "",
        None,
    ]
    messages = [
        message(sms_id, text)
        for sms_id, text in enumerate(obfuscated_texts + negative_texts)
    ]
    data = dataset(
        raw_sms=messages * 2, dim_images=[image("u", 0.8, ["bad.test", None])]
    )
    result_df = sms_evasive_domains(spark, data.folder)
    assert rows(result_df) == [
        (sms_id, "bad.test", 0.8) for sms_id in range(len(obfuscated_texts))
    ]


def test_obfuscated_domains_in_sample_data_match_reference(spark, data_dir):
    data = Dataset(spark, str(data_dir / "sf0.01"))
    threat_by_domain = dict(rows(data.suspects()))
    expected = {
        (sms_id, token, threat_by_domain[token])
        for sms_id, text in rows(
            data.read(SMS).dropna(subset="raw_text"), "sms_id", "raw_text"
        )
        for token in reference_domain_tokens(reference_deobfuscate(text))
        if token in threat_by_domain and token not in reference_domain_tokens(text)
    }
    assert expected and rows(sms_evasive_domains(spark, data.folder)) == sorted(
        expected
    )
