import html
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from topicsieve.llm import queries
from topicsieve.llm.html_extraction import BlockLabeller
from topicsieve.llm.html_leaves import parse_leaves
from topicsieve.llm.lstm import BiLstm

from ..helpers import collect_column_by_key, make_df, rows, read_parquet_rows
from .made_up import generate_prose, collect_sorted_tuples

TITLE = "A made-up title"
FIRST = generate_prose(45, 1)
SECOND = generate_prose(30, 2)
OTHER = generate_prose(35, 3)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
LAYOUTS = [
    f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
    f"<header><h1>Site</h1>{MENU_HTML}</header><main>{ARTICLE_HTML}</main><aside><p>{OTHER}</p></aside>",
    f"<div id=cookieBar>{OTHER}</div><div class=post-body>{ARTICLE_HTML}</div><div id=footer>Ours</div>",
    f"<article>{ARTICLE_HTML}<section id=comments><article><p>{OTHER}</p></article></section></article>",
    f"<article>{ARTICLE_HTML}<div class='ad slot'>{OTHER}</div><form><p>Sign up.</p></form></article>",
    f"<body class=sidebar><div class=has-sidebar>{MENU_HTML}<div role=main>{ARTICLE_HTML}</div></div></body>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td class=copyright>{OTHER}</table>",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><a href=/>Privacy</a> | <a href=/>Terms</a></div>",
    f"<div><p>{OTHER}</p></div><article><div>{ARTICLE_HTML}</div></article><div>{OTHER}</div>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def labeller() -> BlockLabeller:
    return BlockLabeller.train([f"<article><p>{generate_prose(400, 9)}</p></article>"])


def test_parse_leaves_handles_malformed_html():
    page = (
        "<title>No</title><style>p{}</style><script>x='</p>'</script><!-- <p>no -->"
        "<p>H<sub>2</sub>O &amp;\n\t&#x41;&copy;<br>next<p><b>bold<p>1 < 2</p></i>"
        "<div hidden>no</div><div style='display: none'><p>no</div> end"
    )
    texts = [leaf.text for leaf in parse_leaves(page)]
    assert texts == ["H2O & A©", "next", "bold", "1 < 2", "end"]


@pytest.mark.parametrize("damage", ["<a ", "<!--", '<p x="', "<![x", "</", "<script>"])
def test_unterminated_markup_ends_parsing_in_linear_time(damage):
    page = f"<svg/><P CLASS='a>b'>&#{'9' * 5000};&#{'0' * 5000}65;{damage * 100_000}"
    assert [leaf.text for leaf in parse_leaves(page)] == ["\N{REPLACEMENT CHARACTER}A"]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(*(weights.astype(float) for weights in BiLstm.random(3, 2, rng)))
    inputs = rng.normal(size=(8, 3))
    lengths = np.array([2, 0, 5, 1])
    labels = rng.random(8) < 0.5

    def compute_loss() -> float:
        logits = network.logits(inputs, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradients in zip(network, network.gradient(inputs, lengths, labels)):
        for idx in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[idx] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradients[idx], abs=1e-5
            )
            weights[idx] -= 1e-6


def test_leaf_logit_uses_bidirectional_context_from_same_page_only():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 3, 2])
    network = BiLstm.random(3, 4, rng)
    inputs = rng.normal(size=(7, 3))
    for perturbed_idx, affects_logit in enumerate(
        [False, False, True, True, True, False, False]
    ):
        perturbed_inputs = inputs + (np.arange(7) == perturbed_idx)[:, None]
        difference = (
            network.logits(perturbed_inputs, lengths)[3]
            - network.logits(inputs, lengths)[3]
        )
        assert (abs(difference) > 1e-9) == affects_logit


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_unseen_layouts(labeller, page):
    assert labeller.main_texts([page]) == [f"{TITLE} {FIRST} Yes. {SECOND}"]


def test_extract_handles_edge_case_pages(spark, labeller):
    paragraphs = [generate_prose(12, seed) for seed in range(5000)]
    long_page = f"<article><p>{'<p>'.join(paragraphs)}"
    nested_page = "<div>" * 20_000 + LAYOUTS[0]
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}"),
        (4, long_page),
        (5, nested_page),
        (5, nested_page),
        (None, "<p"),
    ]
    pages_df = make_df(
        spark,
        "page_id long, html string",
        [{"page_id": page_id, "html": page} for page_id, page in pages],
    )
    actual = collect_sorted_tuples(
        labeller.extract(pages_df.withColumn("text", lit(0))), "page_id", "text"
    )
    article_text = f"{TITLE} {FIRST} Yes. {SECOND}"
    assert [text for _, text in actual] == [
        "",
        "",
        "",
        " ".join(paragraphs),
        article_text,
        article_text,
        "",
    ]


def test_empty_input(spark):
    pages_df = make_df(spark, "html string", [])
    assert BlockLabeller.fit(pages_df, layouts=40, steps=5).extract(pages_df).isEmpty()


def test_query_returns_article_tag_text(spark, sf_dir):
    def extract_article_text(page: str | None) -> str:
        article_html = "".join(re.findall("(?s)<article>(.*?)</article>", page or ""))
        without_bold_tags = re.sub("</?b>", "", article_html)
        return " ".join(
            html.unescape(re.sub("<[^>]*>", " ", without_bold_tags)).split()
        )

    result_df = queries.main_texts(spark, sf_dir)
    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_parquet_rows(sf_dir, "pages")
    }
    assert collect_column_by_key(result_df, "page_id", "text") == expected
    assert all(row["n_chars"] == len(row["text"]) for row in rows(result_df))
