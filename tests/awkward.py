"""Generate a small synthetic input dataset with a high density of edge cases.

Names and timestamps are sampled from small pools, so ties, duplicates, nulls and rows exactly on
a window boundary occur frequently.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    T,
    image,
    picture,
    script,
    sha256_hex,
    verdict,
    view,
    write_inputs,
)

HOSTS = [
    "a.test",
    "b.test",
    "www.b.test",
    "c.test",
    "d.test",
    "e.test",
    "cdn.test",
    "payco.test",
    "m.payco.test",
    "payc0-login.test",
    "my.pajco.test",
    "paycobank.test",
    "pyco.bnk.test",
]
EDGE_CASE_ADDRESSES = [
    None,
    "",
    " a.test ",
    "HTTP://A.test",
    "b\xfc.test",
    "10.0.0.1",
    "www.",
    "a.test.",
]
URL_TEMPLATES = [
    "{}",
    "{}",
    "https://www.{}/p?q=1",
    "http://{}:8080",
    "https://{}:443/x",
    "{}?x#y",
]
URLS = [
    *(
        f"https://{host}/{name}"
        for host in HOSTS[:7]
        for name in ("logo.png", "verify.js")
    ),
    "https://CDN.test:8443/lib.js?a=1&b=2",
    "data:image/gif;base64,AAAA",
]
SCRIPT_BODIES = [
    "grabFields('x');",
    "grabFields('y'); ",
    "ok();",
    "if(a<b){go()}",
    URLS[0],
]
SHORT_LINKS = [
    f"s.test/{code}"
    for code in ("a", "A", "b", "c", "d", "e", "f", "g", "h", "i", "j", "k")
]
SCORES = [None, 0.0, 0.1, 0.3, 0.5, 0.69, 0.7, 0.9, 1.0]
MIDNIGHT = T.replace(hour=0, minute=0)
MICROSECOND = timedelta(microseconds=1)


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def time(self) -> datetime:
        days = self.choice([0, 0, 0, 0, 1, 1, 2, 3, 7, 8, 30, 31, 35, 365, 366])
        hours = self.choice([0, 0, 0, 1, 1, 3, 3.5])
        jitter = (
            self.choice([0, 0, 5, -5, -55, 10]) * MINUTE
            + self.choice([0, 0, 1, -1]) * MICROSECOND
        )
        return self.choice([T, T, MIDNIGHT]) - days * DAY - hours * HOUR + jitter

    def domains(self):
        return self.maybe(
            [self.maybe(self.choice(HOSTS[1:])) for _ in range(self.randrange(3))]
        )

    def page(self):
        tags = [
            *(
                f'<IMG alt="a > b" src=" {url.replace("&", "&amp;")}\n">'
                for url in URLS
            ),
            *(
                f"<script src='{url.replace('&', '&amp;')}'>ignored()</script>"
                for url in URLS
            ),
            *(f"<script>\n {body}</SCRIPT>" for body in SCRIPT_BODIES),
            "<img src=/logo.png>",
            "<img data-src=lazy.png src=../up.png>",
            '<script src="//cdn.test/verify.js"></script>',
            '<img src=""><script> </script><!-- <img src=gone.png> --><title><!--</title>',
        ]
        return self.maybe("".join(self.choices(tags, k=self.randrange(4))))

    def view(self):
        address = self.choice(URL_TEMPLATES).format(self.choice(HOSTS))
        view_ts = self.time()
        return view(
            self.choice(EDGE_CASE_ADDRESSES) if self.random() < 0.15 else address,
            self.maybe(view_ts),
            self.maybe(self.randrange(4)),
            self.page(),
            ingest_ts=view_ts + self.choice([0, 0, 0, -1, 0.5, 1, 3, 6, 24, 30]) * HOUR,
            view_date=(view_ts + self.choice([0, 0, 0, 1, -1]) * DAY).date(),
        )

    def assessment(self):
        return {
            "is_suspicious": self.maybe(self.random() < 0.5),
            "first_seen_ts": self.maybe(self.time()),
            "assessed_ts": self.maybe(self.time()),
        }

    def asset(self) -> tuple[str, str]:
        return self.choice(["image", "script"]), self.choice(URLS + SCRIPT_BODIES)

    def picture(self):
        valid_image = picture(
            self.randrange(3), *self.choices([1, 3], k=2), fade=self.randint(1, 9)
        )
        reshaped = (
            {"width": 18, "height": 32}
            if valid_image["width"] == 24
            else {"width": 4, "height": 16}
        )
        blank = {"pixels": bytes(len(valid_image["pixels"]))}
        corruptions = [
            reshaped,
            blank,
            {"pixels": b"cut"},
            {"width": None},
            {"channels": 2},
        ]
        return valid_image | self.choice([{}] * 8 + corruptions)

    def text(self):
        words = [
            *HOSTS,
            *SHORT_LINKS,
            "WWW.C.TEST.",
            "https://S.TEST/A",
            "me@d.test",
            "x.pdf",
            "hi",
            "-",
        ]
        return self.maybe(" ".join(self.choices(words, k=self.randrange(4))))


def write_edge_case_inputs(input_dir: Path, seed: int = 0) -> str:
    rng = _RandomDataGenerator(seed)
    views = [rng.view() for _ in range(900)]
    for host, num_users in zip(HOSTS, (400, 130, 100, 60)):
        views += [
            view(host, T - (1 + user_id % 50) * MINUTE, user_id)
            for user_id in range(num_users)
        ]
        views += [
            view(host, T - 2 * DAY + slot * 5 * MINUTE) for slot in (0, 1, 30)
        ] * (num_users // 2)
    verdicts = [
        verdict(
            verdict_id,
            *rng.asset(),
            rng.choice(SCORES),
            rng.time(),
            is_suspicious=rng.maybe(rng.random() < 0.4),
            model_version=rng.maybe(rng.choice(["m1", "m2"])),
        )
        for verdict_id in range(300)
    ]
    target_urls = [
        *(f"{scheme}{link}" for link in SHORT_LINKS for scheme in ("", "http://")),
        *URLS,
    ]
    return write_inputs(
        input_dir,
        raw_domains_views=views + views[:40],
        raw_sms=[
            {
                "sms_id": rng.randrange(200),
                "received_ts": rng.maybe(rng.time()),
                "user_id": rng.maybe(rng.randrange(4)),
                "raw_text": rng.text(),
            }
            for _ in range(400)
        ],
        dim_images=[
            image(url, rng.choice(SCORES), rng.domains(), **rng.assessment())
            for url in rng.sample(URLS, 11)
        ],
        dim_scripts=[
            script(
                ref,
                rng.choice(SCORES),
                rng.domains(),
                rng.maybe(ref in SCRIPT_BODIES),
                **rng.assessment(),
            )
            for ref in rng.sample(URLS + SCRIPT_BODIES[:4], 13)
        ],
        asset_verdicts=verdicts + verdicts[:30],
        asset_labels=[
            {
                "asset_id": sha256_hex(ref),
                "kind": kind,
                "is_malicious": rng.maybe(rng.random() < 0.3),
                "labeled_ts": rng.time(),
            }
            for kind, ref in (rng.asset() for _ in range(50))
        ],
        asset_fetches=[
            {
                "fetch_id": fetch_id,
                "url": rng.choice(URLS),
                "fetched_ts": rng.time(),
                "http_status": rng.choice([200, 200, 200, 404, None]),
                "payload": rng.choice(
                    [b"\xffverify", b"one", b"\xc3grabFields", b"", None]
                ),
            }
            for fetch_id in range(120)
        ],
        short_links=[
            {
                "short_link": rng.choice(SHORT_LINKS),
                "target_url": rng.maybe(rng.choice(target_urls)),
                "checked_ts": rng.choice([T, T - DAY]),
            }
            for _ in range(25)
        ],
        protected_brands=[
            {"brand": "PayCo", "official_domain": "PayCo.test"},
            {"brand": "bank", "official_domain": "bank.test"},
            {"brand": "c0-log", "official_domain": "log.test"},
        ],
        cycle_runs=[
            {
                "run_id": run_id,
                "slot_ts": slot_ts,
                "attempt": 1,
                "status": rng.choice(
                    ["success", "success", "failed", "running", "SUCCESS"]
                ),
                "finished_ts": rng.maybe(
                    slot_ts + rng.choice([0, -5, 2, 60, 300]) * MINUTE
                ),
            }
            for run_id, slot_ts in enumerate(
                T - rng.randrange(700) * 5 * MINUTE for _ in range(300)
            )
        ],
        image_pixels=[
            {
                "picture_id": n,
                "url": rng.choice(URLS),
                "fetched_ts": rng.time(),
                **rng.picture(),
            }
            for n in range(70)
        ],
        brand_logos=[
            {
                "logo_id": n,
                "brand": rng.choice(["PayCo", "bank", "payco"]),
                **rng.picture(),
            }
            for n in range(12)
        ],
    )
