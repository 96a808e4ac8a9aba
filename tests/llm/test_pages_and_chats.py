"""Main text of made-up pages, and chats written and read back."""

import hashlib
import random

import numpy as np
import pytest

from reelsmith.llm.chat_format import CHAT, conversation_digests, format_turns, read_turn
from reelsmith.llm.html_extraction import Page, consistent_choice, extract_main_text, fit_extraction

# The page below is made up for the test.
PROSE = "A long sentence of plain prose, with commas; it goes on for a while. And another one follows it here."
SITE = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header><h2>Site</h2></header>
<ul class="menu"><li><a href="/">Home</a></li><li><a href="/a">About</a></li><li><a href="/b">News</a></li></ul>
<div class="post-content"><h1>The  title</h1><p>{PROSE} caf&eacute; &amp; tea<br>next<p>{PROSE}
<b>bold</b> end</p><ul><li>{PROSE}<li>{PROSE}</ul></div>
<div id="comments"><p>{PROSE}</p></div><div class="cookie-notice">We use cookies</div><script>var t="</p>";</script>
<footer>&copy; me</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", SITE, 0), (2, None, None, 0), (3, "v", "", 0), (4, "w", "<p", 0), (1, "u", SITE, 0)],
                                  "page_id long, url string, html string, text int")
    out = extract_main_text(pages, fit_extraction(pages)).collect()
    want = "\n\n".join(["The title", f"{PROSE} café & tea next", f"{PROSE} bold end", PROSE, PROSE])
    assert sorted((r.page_id, r.text) for r in out) == [(1, want), (1, want), (2, ""), (3, ""), (4, "")]
    assert extract_main_text(pages.limit(0), fit_extraction(pages.limit(0))).count() == 0


@pytest.mark.parametrize(("main", "advert"), [("article", "zone-7"), ("main", "qx"), ("div", "zone-7"), ("div", "content-promo")])
def test_parts_with_unknown_names(spark, main, advert):
    # A made-up page whose advert, links and text may have names that no list knows.
    links = "".join(f'<li><a href="/{i}">Item {i}</a></li>' for i in range(6))
    html = (f'<body><div class="tz1"><ul>{links}</ul></div><div class="{advert}">Buy the new thing today.</div>'
            f'<{main}><h1>Title</h1><p>{PROSE}</p><p>Short one.</p><p>{PROSE} {PROSE}</p></{main}><div class="kk">All rights reserved</div>')
    pages = spark.createDataFrame([(1, "u", html), (2, "v", SITE)], "page_id long, url string, html string")
    trees = fit_extraction(pages)
    assert len(np.unique(trees.feature)) > 5
    assert extract_main_text(pages, trees).filter("page_id = 1").first().text.split("\n\n") == [
        "Title", PROSE, "Short one.", f"{PROSE} {PROSE}"]


def test_kept_nodes_have_kept_parents():
    rng = random.Random(1)
    for _ in range(200):
        n = rng.randint(1, 9)
        parents = [-1] + [rng.randrange(i) for i in range(1, n)]
        odds = np.array([rng.uniform(-3, 3) for _ in range(n)])
        kept = consistent_choice(parents, odds)
        assert all(kept[parents[i]] for i in range(1, n) if kept[i])
        value = lambda choice: sum(o for o, k in zip(odds, choice, strict=True) if k)
        choices = [[True] + [bool(bits >> i & 1) for i in range(n - 1)] for bits in range(2 ** (n - 1))]
        best = max(value(c) for c in choices if all(c[parents[i]] for i in range(1, n) if c[i]))
        assert value(kept) == pytest.approx(best)


def test_text_runs_follow_page_order():
    texts = [t for _, t in Page("<div>one<p>two</p>three <i>x</i><br>four</div>five").texts()]
    assert texts == ["one", "two", "three x four", "five"]


@pytest.mark.parametrize("start", ["<body>", "<body><div>", "<div>", "<p>", "<b>", ""])
def test_head_without_end_tag(start):
    head = "<html><head>\n<meta charset=utf-8><title>T</title>\n<noscript><img src=a>no</noscript><style>p{}</style>"
    texts = [t for _, t in Page(f"{head}{start}one<p>two<script>var t</script></html>").texts()]
    assert texts == ["one", "two"]


def test_chats_survive_a_round_trip(spark):
    rng = random.Random(6)
    # Made-up turns that hold the template's own marks.
    bits = ["### ", "assistant", ": ", " </turn>\n", "\\", "</turn>", "###", "hi", "é", "\n", ":", " "]
    chats = {i: [(rng.choice(["user", "assistant", "system", "a: b", "\\"]), "".join(rng.choice(bits) for _ in range(rng.randint(0, 9))))
                 for _ in range(rng.randint(1, 6))] for i in range(150)}
    chats[200] = [("user", "q"), ("assistant", "a")]
    rows = [(i, t, role, text, 0) for i, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rows += [(201, None, None, None, 0)]
    chats[201] = [("", "")]
    rng.shuffle(rows)
    formatted = format_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position int"))
    written = {}
    for r in formatted.collect():
        written.setdefault(r.conv_id, {})[r.position] = "".join(s.text for s in r.segments)
    assert {i: [read_turn(t[k]) for k in sorted(t)] for i, t in written.items()} == chats
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in conversation_digests(formatted).collect():
        turns = chats[r.conv_id]
        learned = "".join(text for role, text in turns if role in CHAT.learned)
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
        assert r.formatted_chars == sum(map(len, written[r.conv_id].values()))
        states = ["", *[role for role, _ in turns]]
        assert r.valid == all(b in CHAT.follows.get(a, ()) for a, b in zip(states, states[1:], strict=False))
    assert conversation_digests(formatted.limit(0)).count() == 0
