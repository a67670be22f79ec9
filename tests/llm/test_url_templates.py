"""Path templates against a plain walk down every host's tree, one segment at a time."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from gridweave.llm import urls


def _walk(pages: list[tuple[str, str]]) -> dict[tuple[str, str], str]:
    """The template of every (host, path), by the rule for names applied at each depth in turn."""
    found = {}
    below = {(host, path): ("", [s for s in path.split("/") if s]) for host, path in pages}
    times = Counter(pages)
    while below:
        seen = defaultdict(Counter)
        for page, (template, rest) in list(below.items()):
            if rest:
                seen[page[0], template][rest[0]] += times[page]
            else:
                found[page] = template or "/"
                del below[page]
        for page, (template, rest) in below.items():
            siblings = seen[page[0], template]
            named = siblings[rest[0]] >= urls.NAMED_TIMES * (1 + math.log10(len(siblings)))
            below[page] = (f"{template}/{rest[0] if named else '*'}", rest[1:])
    return found


def _check(spark, pages: list[tuple[str, str]]) -> dict[tuple[str, str], str]:
    df = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "id long, host string, path string")
    rows = urls.templates(df).collect()
    assert sorted(r["id"] for r in rows) == list(range(len(pages)))
    expected = _walk(pages)
    assert {(r["host"], r["path"]): r["template"] for r in rows} == expected
    return expected


def test_templates_equal_a_plain_walk(spark):
    rng = random.Random(3)
    pages = [("a.com", "/" + "/".join(rng.choice(["en", "de", "news", "x" + str(rng.randint(0, 60))]) for _ in range(rng.randint(0, 5)))) for _ in range(900)]
    pages += [("b.com", f"/shop//item/{i}/") for i in range(40)] + [("b.com", "/shop/item")] * 3 + [("", "")] * 2 + [("few.com", "/one/two")] * 4
    found = _check(spark, pages)
    assert found["b.com", "/shop//item/7/"] == "/shop/item/*" and found["few.com", "/one/two"] == "/*/*"


def test_a_long_path_without_branches_takes_one_step(spark, monkeypatch):
    trap = "/calendar" + "/next" * 300
    steps = []
    step = urls._shared_start
    monkeypatch.setattr(urls, "_shared_start", lambda pages: steps.append(1) or step(pages))
    found = _check(spark, [("trap.com", f"{trap}/{i}") for i in range(12)])
    assert set(found.values()) == {f"{trap}/*"} and len(steps) <= 3
