"""Test HTML block splitting, the BiLSTM labeller, and text extraction on unseen layouts. All pages are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from reachweave.llm.html_blocks import split_blocks
from reachweave.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    predict_main_texts,
)
from reachweave.llm.lstm import BiLstm
from tests.graphs import collect_rows
from tests.llm.corpus import prose, table, with_clashing_columns

MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>Local news</a><li><a href='/about'>About us</a></ul>"
ARTICLE = [
    "The ferry returns",
    "After two winters in the yard the old ferry crossed the river again on Monday, with a new engine and its old "
    "bell. Some forty people had waited at the landing since dawn, and the first of them paid with a pie.",
    "It sank.",
    "What comes next",
    "The council will meet on Friday to decide whether to raise it once more. The ferryman, who swam ashore with the "
    "bell under his arm, says that he would rather have a bridge and has already drawn one on the back of a ticket.",
]
TITLE = f"<h1>{ARTICLE[0]}</h1>"
BODY = f"<p>{ARTICLE[1]}</p><p>{ARTICLE[2]}</p>{{}}<h2>{ARTICLE[3]}</h2><p>{ARTICLE[4]}</p>".format
READER_COMMENT = "I took this ferry for thirty years and never once got my feet wet, so I cannot see what went wrong here."
COOKIE_NOTICE = "We use cookies to count our visitors. By reading on you agree to this."
AD_TEXT = "Warm socks for cold rivers, now three pairs for the price of two."

LAYOUTS = {
    "semantic": f"<header><a href='/'>River Post</a></header><nav>{MENU}</nav><main><article>{TITLE}"
    f"{BODY(f'<aside><p>{AD_TEXT}</p></aside>')}</article><section id='comments'><h2>Comments</h2><article><p>{READER_COMMENT}"
    "</p></article></section></main><form><p>Get our letter.</p><input></form><footer><p>All rights kept.</footer>",
    "named": f"<div class='cookie-banner'>{COOKIE_NOTICE}</div><div id='topNav'>{MENU}</div><div class='page has-sidebar'>"
    f"<div class='post-body'>{TITLE}{BODY(f'<div class=ad-slot>{AD_TEXT}</div>')}</div><div class='comment-list'>"
    f"<p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div><div class='sidebar'><p>{AD_TEXT}</p></div></div>"
    "<div id='footer'>Imprint</div>",
    "opaque": f"<div class='x1'>{MENU}</div><div class='x2'>{COOKIE_NOTICE} <a href='#'>OK</a></div><div class='x3'>{TITLE}"
    f"{BODY('')}</div><div class='x4'><h3>Two replies</h3>{f'<div><div>Reader</div><p>{READER_COMMENT}</p></div>' * 2}</div>"
    "<div class='x5'>&copy; River Post</div>",
    "table": f"<table><tr><td>{MENU}<td><div>{TITLE}{BODY('')}</div><td><a href='/socks'>{AD_TEXT}</a></table>"
    "<div>&copy; River Post</div>",
}


@pytest.fixture(scope="module")
def labeller(spark):
    rng = Random(7)
    pages = [
        f"<nav>{MENU}</nav><article><p>{prose(rng, 200)}</article><footer>Imprint"
        for _ in range(30)
    ]
    return fit_block_labeller(
        table(spark, [(page,) for page in [*pages, pages[0], None, ""]], "html string")
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a&amp;b&nbsp; &#233;\n<b>c</b>d<p>e", ["a&b é cd", "e"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a<i hidden>h</i>",
            ["a"],
        ),
        ("<p style='display: none'>a<p>b", ["b"]),
        ("<p>a<br>b<br> <br>c</i></div><li>d<li>e", ["a b", "c", "d", "e"]),
        ("<b><div>a</b>b</div>1 < 2 &lt;p&gt;", ["ab", "1 < 2 <p>"]),
        (
            "<P title='>'>a<SCRIPT src=x /><svg><title>t</title></svg> b<!-- cut off",
            ["a b"],
        ),
        (
            "<div>" * 5000 + f"deep&#{'9' * 5000};<![x]>" + "<a " * 100_000,
            ["deep\ufffd"],
        ),
    ],
)
def test_splits_html_into_normalized_text_blocks(html, texts):
    assert [block.text for block in split_blocks(html)] == texts


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(inputs=3, hidden=2, dtype=np.float64)
    sequences = [rng.normal(size=(length, 3)) for length in (1, 4, 3)]
    labels = [rng.random(len(sequence)) < 0.5 for sequence in sequences]

    def compute_loss():
        probs = np.concatenate(model.predict(sequences))
        targets = np.concatenate(labels)
        return -np.log(np.where(targets, probs, 1 - probs)).mean()

    for param, gradient in zip(model.parameters, model.gradients(sequences, labels)):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-5
            )
            param[index] -= 1e-6


def test_bilstm_learns_labels_that_depend_on_both_sequence_ends():
    sequences = list(
        np.random.default_rng(0).integers(0, 2, (256, 8, 1))
        * np.float32([[1], *[[0]] * 6, [1]])
    )
    labels = [
        np.full(8, sequence[0, 0] * sequence[-1, 0] > 0) for sequence in sequences
    ]
    model = BiLstm(inputs=1).fit(sequences, labels, epochs=25)
    assert np.array_equal(np.array(model.predict(sequences)) > 0.5, labels)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layout(labeller, layout):
    assert (
        next(predict_main_texts(labeller, [LAYOUTS[layout]])).split("\n\n") == ARTICLE
    )


def test_extracts_full_main_text_for_every_row(spark, labeller):
    paragraphs = [prose(Random(n), 40) for n in range(3000)]
    long_page = f"<nav>{MENU}</nav><article>{TITLE}<p>{'<p>'.join(paragraphs)}</article><footer>Imprint</footer>"
    expected = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        (long_page, "\n\n".join([ARTICLE[0], *paragraphs])),
    ]
    expected += [
        (
            LAYOUTS["semantic"].replace("sank", "sank 🙂"),
            "\n\n".join(ARTICLE).replace("sank", "sank 🙂"),
        )
    ] * 2
    pages = with_clashing_columns(
        table(spark, [row[:1] for row in expected], "html string"), "text", "n_chars"
    )
    extracted = extract_main_text(pages, labeller)
    assert extracted.columns == pages.columns
    assert collect_rows(extracted, "html", "text", "n_chars") == Counter(
        (*row, len(row[1])) for row in expected
    )


def test_fit_and_extract_handle_empty_input(spark):
    pages = table(spark, [], "html string")
    assert not collect_rows(
        extract_main_text(pages, fit_block_labeller(pages, layouts=20, epochs=1))
    )
