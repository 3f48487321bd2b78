"""Property test of the link extractor: pages built from a known structure parse back to it.

The pages are made up for the test: month labels (padded, wrapped in tags,
repeated), lists with links (some without href, some entity-encoded), stray
labels without a list, and a decoy section of another year.
"""

from __future__ import annotations

import html

from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.operators.links import section_links

words = st.sampled_from(["January", "February", "March", "April", "May", "June", "Notes"])
hrefs = st.text(alphabet="abcxyz/_-.?=& 0123", min_size=1, max_size=12)
link = st.tuples(hrefs, st.booleans())          # (href, has_href)
block = st.tuples(words, st.integers(0, 3), st.booleans(), st.lists(link, max_size=4))


def render(blocks, stray_last: bool) -> tuple[str, list[tuple]]:
    """HTML for the 2019 section and the rows the extractor should give."""
    parts = ['<div id="faq2018"><p>Old</p><ul><li><a href="/old.parquet">x</a></li></ul></div>',
             '<div class="faq-answers" id="faq2019">']
    expected: dict[str, list[str]] = {}
    for label, pad, wrap, links in blocks:
        shown = f"<strong>{label}</strong>" if wrap else label
        parts.append(f"<p>{'&nbsp;' * pad} {shown}\n</p><ul>")
        for target, has in links:
            attr = f' href="{html.escape(target, quote=True)}"' if has else ""
            parts.append(f"<li><a{attr}>x</a></li>")
        parts.append("</ul>")
        expected[label] = [t for t, has in links if has]
    if stray_last:
        parts.append("<p>Stray</p>")
    parts.append("</div>")
    rows = []
    for pos, (label, targets) in enumerate(expected.items()):
        rows.extend((2019, label, pos, i, t) for i, t in enumerate(targets))
    return "".join(parts), rows


@settings(max_examples=200, deadline=None)
@given(blocks=st.lists(block, min_size=1, max_size=6), stray_last=st.booleans())
def test_extractor_recovers_the_structure(blocks, stray_last):
    page, rows = render(blocks, stray_last)
    found, got = section_links(page, {2019})
    assert found == [2019]
    assert got == rows
