"""Main text of pages in layouts that the labeller was not taught with; all pages are made up for the test."""

import time

import pytest

from sabana.llm import main_text
from sabana.llm.page_blocks import blocks

A = "The river rose by two metres in one night, and the lower town was under water by noon."
B = "Nobody was hurt, the mayor said, because most people had left their homes in time."
C = "Engineers will look at the old wall next week and report to the council in spring."
LINKS = "<ul><li><a href=/a>World</a></li><li><a href=/b>Sport</a></li><li><a href=/c>Money</a></li></ul>"
SAID = "<p>I have never seen anything like it in all my years here.</p><p>They should have built a higher wall.</p>"

LAYOUTS = {
    "list in main": (f"<nav>{LINKS}</nav><main><h1>Flood</h1><p>{A}</p><ul><li>First</li><li>Second</li></ul><p>{B}</p></main><footer>Imprint</footer>", f"Flood\n{A}\nFirst\nSecond\n{B}"),
    "reader opinions": (f"<main><h1>Flood</h1><p>{A}</p><p>{B}</p></main><div id=reader-opinions>{SAID}</div>", f"Flood\n{A}\n{B}"),
    "most read": (f"<div class=story-body><h1>Flood</h1><p>{A}</p><p>{C}</p></div><div class=most-read><h3>Most read</h3>{LINKS}</div>", f"Flood\n{A}\n{C}"),
    "blog": (
        f"<div id=page class=site><header id=masthead><a href=/>My blog</a></header><div id=primary class=content-area><div class='entry-content'><h1>Flood</h1><p>{A}</p><blockquote>{B}</blockquote></div>"
        f"<div id=comments>{SAID}</div></div><div class=widget-area>{LINKS}</div></div>",
        f"Flood\n{A}\n{B}",
    ),
    "header in article": (f"<article><header><h1>Flood</h1></header><section><h2>Damage</h2><p>{A}</p></section><section><p>{B}</p></section></article><aside>{SAID}</aside>", f"Flood\nDamage\n{A}\n{B}"),
    "table": (f"<div class=cookie-consent>We use cookies.</div><main><h1>Levels</h1><table><tr><td>Monday</td><td>Four metres</td></tr></table><p>{A}</p></main>", f"Levels\nMonday\nFour metres\n{A}"),
    "roles": (f"<div role=navigation>{LINKS}</div><div role=main><h1>Flood</h1><p>{A}</p><p>{C}</p></div><div role=contentinfo>Rights reserved</div>", f"Flood\n{A}\n{C}"),
    "advert within": (f"<article><h1>Flood</h1><p>{A}</p><div class=ad-slot><p>Buy a boat today.</p></div><p>{B}</p><form><p>Your e-mail</p><button>Send</button></form><p>{C}</p></article>", f"Flood\n{A}\n{B}\n{C}"),
    "unclosed": (f"<nav>{LINKS}</nav><div class=post-text><h1>Flood</h1><p>{A}<p>{B}<ol><li>One<li>Two</ol></div><div class=related-posts>{LINKS}</div>", f"Flood\n{A}\n{B}\nOne\nTwo"),
    "definitions": (f"<div class=wrapper><div class=sidebar>{LINKS}</div><main><h1>Terms</h1><dl><dt>Crest</dt><dd>{A}</dd></dl><pre>level 4</pre></main></div>", f"Terms\nCrest\n{A}\nlevel 4"),
    "links in text": (f"<main><h1>Flood</h1><p>{A}</p><ul><li><a href=/x>Report of the council</a></li></ul><p><a href=/y>{B}</a></p></main><nav>{LINKS}</nav>", f"Flood\n{A}\nReport of the council\n{B}"),
    "newsletter": (f"<section class=newsletter-signup><h3>Stay informed</h3><p>Get our letter every day.</p></section><article><p>{A}</p><p>{B}</p></article><div class=discussion>{SAID}</div>", f"{A}\n{B}"),
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return main_text.fit(spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet"))


@pytest.mark.parametrize("name", LAYOUTS)
def test_layout(model, name):
    html, text = LAYOUTS[name]
    assert model.extract([f"<html><head><title>News</title></head><body>{html}</body></html>"]) == [text]


def test_unclosed_elements_take_linear_time(model):
    started = time.monotonic()
    assert len(blocks("<div>a " * 100_000)) == 100_000
    assert len(blocks("<div>" + "<span>" * 50_000 + "<p>x</p></i>" * 50_000)) == 50_000
    model.extract(["<div>a " * 100_000])
    assert time.monotonic() - started < 60
