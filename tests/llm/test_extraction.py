"""Tests for HTML block parsing, the LSTM, and main-text extraction on unseen layouts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hiremarts.llm.extraction import extract_main_text, train_block_labeller
from hiremarts.llm.html_blocks import parse_blocks
from hiremarts.llm.lstm import BidirectionalLstm
from hiremarts.session import create_small_dataframe
from tests.llm.corpus import collect_by_id, add_dirty_data, prose

MENU = "<ul>" + "<li><a href='/'>kaki</a></li>" * 5 + "</ul>"

# Synthetic page templates. {main} is the placeholder for the main text and {other} for boilerplate.
SEMANTIC_LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><div class='cookie-notice'><p>{{other}}</div>"
    "<main><article>{main}</article>"
    "<section id='comments'><h2>Comments</h2><article><p>{other}</article></section></main><aside><p>{other}</aside>",
    f"<body class='has-sidebar'><div id='top-nav'>{MENU}</div><div class='wrap'><div class='postBody'>{{main}}"
    "<div class='share'>Share this</div></div><div class='sidebar'><p>{other}</div></div>"
    "<div>All rights reserved</div>",
    "<article>{main}<form><label>Your address</label><input><button>Send</button></form><div class=ad>{other}</div>",
]
NON_SEMANTIC_LAYOUTS = [
    f"<body><div>{MENU}</div><div>{{main}}</div><div>{MENU}</div><div>kako 2024</div>",
    "{main}",
]
HTML_FRAGMENTS = [
    *"<>/'\"=& !-xp",
    "<p",
    "<li>",
    "</p>",
    "<a>",
    "<i hidden>",
    "</i>",
    "<script>",
    "&#",
]


def make_pages_df(spark, htmls):
    rows = [
        (page_id, f"https://example.com/{page_id}" if page_id else None, html)
        for page_id, html in enumerate(htmls)
    ]
    return create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )


def filled(layout: str, seed: int) -> tuple[str, list[str]]:
    title = prose(4, seed)
    body = [prose(10 + seed * n % 50, 99 * seed + n) for n in range(1, 3 + seed % 6)]
    main_html = f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in body)
    return layout.format(main=main_html, other=prose(30, -seed - 1)), [title, *body]


@pytest.fixture(scope="module")
def labeller(spark):
    layout = (
        f"<body><nav>{MENU}</nav><article>{{main}}</article><footer>{{other}}</footer>"
    )
    return train_block_labeller(
        make_pages_df(spark, [filled(layout, seed)[0] for seed in range(30)])
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a<b>b</b>\n c&amp;lt;&nbsp;&#233;<br>d<p>e", ["ab c&lt; é d", "e"]),
        (
            "<title>t</title><script>'</p>x'</script ><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<div title='a>b'>1 < 2</div>3<div>4</span></div></div>", ["1 < 2", "3", "4"]),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<div style='display: none'><p>f</div>g",
            ["ae", "g"],
        ),
        ("<ul><li hidden>a<li>b</ul><svg/><noscript>c<script>d", ["b", "c"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="overlong references"
        ),
        ("<p>cut off <a href='x", ["cut off"]),
    ],
)
def test_parses_html_into_text_blocks(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_blocks_are_non_empty_and_whitespace_normalized(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in parse_blocks("".join(fragments))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalLstm(3, 2)
    network.weights = {
        name: value.astype(float) for name, value in network.weights.items()
    }
    inputs = rng.normal(size=(8, 3))
    offsets = np.array([0, 1, 1, 5, 8])
    labels = rng.random(8) < 0.5

    def compute_perturbed_loss(weights, index, delta) -> float:
        weights[index] += delta
        probabilities = network.probabilities(inputs, offsets)
        weights[index] -= delta
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in network.gradients(inputs, offsets, labels).items():
        for index in np.ndindex(gradient.shape):
            loss_plus, loss_minus = (
                compute_perturbed_loss(network.weights[name], index, delta)
                for delta in (1e-6, -1e-6)
            )
            assert gradient[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-7
            )


def test_lstm_learns_labels_requiring_bidirectional_context():
    rng = np.random.default_rng(0)

    def make_example():
        features = rng.random((12, 2)) < 0.1
        return features.astype(np.float32), (features[:, 0].cumsum() > 0) & (
            features[::-1, 1].cumsum()[::-1] > 0
        )

    network = BidirectionalLstm(2, 8)
    network.fit([make_example() for _ in range(300)], steps=200)
    inputs, labels = map(np.concatenate, zip(*(make_example() for _ in range(100))))
    assert (
        (network.probabilities(inputs, np.arange(0, 1201, 12)) > 0.5) == labels
    ).mean() > 0.99


def test_extracts_exact_main_text_from_unseen_semantic_layouts(spark, labeller):
    htmls, expected_blocks = zip(
        *(
            filled(layout, seed)
            for layout in SEMANTIC_LAYOUTS
            for seed in range(100, 130)
        )
    )
    actual = collect_by_id(extract_main_text(make_pages_df(spark, htmls), labeller))
    assert [actual[page_id].text.split("\n") for page_id in range(len(htmls))] == list(
        expected_blocks
    )


def test_extraction_has_high_precision_and_recall_on_non_semantic_layouts(
    spark, labeller
):
    htmls, expected_blocks = zip(
        *(
            filled(layout, seed)
            for layout in NON_SEMANTIC_LAYOUTS
            for seed in range(100, 130)
        )
    )
    actual = collect_by_id(extract_main_text(make_pages_df(spark, htmls), labeller))
    num_correct = sum(
        len(set(row.text.split("\n")) & set(expected_blocks[page_id]))
        for page_id, row in actual.items()
    )
    assert num_correct >= 0.97 * sum(
        map(len, expected_blocks)
    ) and num_correct >= 0.97 * sum(row.n_kept for row in actual.values())


def test_handles_dirty_data_and_edge_case_pages(spark, labeller):
    paragraphs = [prose(12, seed) for seed in range(5000)]
    expected_by_html = {
        None: "",
        "": "",
        "<script>only()</script>": "",
        "<article><p>\U0001f600 é": "\U0001f600 é",
        "<article><p>" + "<p>".join(paragraphs): "\n".join(paragraphs),
        "<article>" + "<div>" * 5000 + "deep": "deep",
    }
    actual = collect_by_id(
        extract_main_text(
            add_dirty_data(make_pages_df(spark, expected_by_html), "page_id", "html"),
            labeller,
        )
    )
    assert [row[2:4] for _, row in sorted(actual.items())] == [
        (text, len(text)) for text in expected_by_html.values()
    ]
    assert (actual[0].url, actual[1].url) == (None, "https://example.com/1")


@pytest.mark.parametrize("htmls", [[], [None, "<p> </p>"]])
def test_handles_input_without_text(spark, htmls):
    pages_df = make_pages_df(spark, htmls)
    assert [
        row.text
        for row in extract_main_text(pages_df, train_block_labeller(pages_df)).collect()
    ] == [""] * len(htmls)
