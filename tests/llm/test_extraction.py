"""Tests for sum-product inference and main-text extraction, including page layouts unseen in training."""

from collections import Counter
from html import escape
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotgrid.llm.extraction import extract_main_text, train_content_model
from ballotgrid.llm.page_tree import parse_page
from ballotgrid.llm.reports import page_texts
from ballotgrid.llm.tree_model import Forest, TreeModel
from tests.llm.corpus import TextGenerator, write_corpus
from tests.support import values

SIMPLE_TEMPLATE = "<nav>{menu}</nav><div class=ad>{line}</div><article><h1>{title}</h1>{body}</article><footer>© {line}</footer>"
SEMANTIC_TEMPLATES = [
    """<header><h1><a href=/>Site</a></h1>{menu}</header><div id=cookie-notice><p>{aside}</p></div><main><article>
    <header><h1>{title}</h1></header>{body}<div class="share-bar">{menu}</div><aside>{aside}</aside>
    <section id=comments><h2>Replies</h2><article><p>{aside}</p></article><article>{chatter}</article></section>
    </article><form><p>{line}</p><button>Go</button></form></main><footer><p>{aside}</p></footer>""",
    """<div class="page has-sidebar"><div id=header>{line}</div><div class=menu>{menu}</div><div class=content>
    <h1>{title}</h1><div class=entryBody>{body}<div class=advert>{line}</div></div></div>
    <div class=sidebar><p>{aside}</p>{menu}</div><div class=comment-list>{chatter}</div></div>""",
    """<form id=whole><table><tr><td>{menu}<td><h1>{title}</h1>{body}</table></form><div>© {line}</div>""",
]
NON_SEMANTIC_TEMPLATES = [
    "<div><div>{menu}</div><div><h1>{title}</h1>{body}</div><div><div>{line}</div>{menu}</div></div>",
    "<div>{line}</div><div><div><h1>{title}</h1><div>{body}</div></div><div>{menu}<p>{line}</p></div></div>",
]
HTML_FRAGMENTS = "<p>|</p>|<li>|<td>|<a href=x>|</a>|<div hidden>|</div>|<![x]>|<!--|-->|<|&|x".split(
    "|"
)


def page(generator: TextGenerator, template: str) -> tuple[str, str]:
    """Render a synthetic page from the template and return its HTML and expected main text."""

    def make_sentence(num_words: int) -> str:
        return " ".join(generator.words(num_words)) + "."

    title = " ".join(generator.words(5))
    paragraphs = [
        make_sentence(60),
        "Tom & Jerry <3",
        *(make_sentence(generator.random.randint(2, 90)) for _ in range(4)),
    ]
    template_fields = {
        "title": title,
        "body": "".join(
            f"<p>\n {escape(paragraph).replace(' ', ' <i></i>  ', 2)}"
            for paragraph in paragraphs
        )
        + "</p>",
        "menu": "<ul>"
        + "".join(f"<li><a href=/{word}>{word}</a>" for word in generator.words(5))
        + "</ul>",
        "line": make_sentence(9),
        "aside": make_sentence(40),
        "chatter": "".join(f"<div><p>{make_sentence(70)}</p></div>" for _ in range(8)),
    }
    head = f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>a='</p>'</script><body>"
    return head + template.format(**template_fields), "\n\n".join([title, *paragraphs])


def test_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, 4, -1, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    forest = Forest(parents, depths, rng.normal(size=(8, 4)))
    model = TreeModel(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    node_scores = forest.features @ model.node_weights
    children = np.flatnonzero(depths)
    marginals = np.zeros((8, 3))
    pair_counts = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=8)):
        edge_states = states[parents[children]], states[children]
        weight = np.exp(
            node_scores[range(8), states].sum() + model.edge_weights[edge_states].sum()
        )
        marginals[range(8), states] += weight
        np.add.at(pair_counts, edge_states, weight)
    for actual, expected in zip(model.infer(forest), (marginals, pair_counts)):
        assert actual == pytest.approx(expected / marginals[0].sum())


def test_weakly_supervised_model_extracts_text_from_all_layouts(spark, tmp_path):
    generator = TextGenerator(13)
    pages = [
        page(generator, template)
        for template in [SIMPLE_TEMPLATE] * 40
        + (SEMANTIC_TEMPLATES + NON_SEMANTIC_TEMPLATES) * 6
    ]
    pages += [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav><footer>© Site</footer>", ""),
        pages[0],
    ]
    pages += [("<div>" * 3_000 + "<article>a<br>b &eacute;&#33;<p hidden>c", "a b é!")]
    pages += [
        ("<main>" + "<p>Once more.</p>" * 20_000, "\n\n".join(["Once more."] * 20_000))
    ]
    rows = [(page_id or None, None, html) for page_id, (html, _) in enumerate(pages)]
    expected = [
        (page_id or None, None, text, len(text))
        for page_id, (_, text) in enumerate(pages)
    ]
    assert Counter(
        values(page_texts(spark, write_corpus(tmp_path, pages=rows)))
    ) == Counter(expected)


def test_model_generalizes_to_unseen_layouts(spark):
    generator = TextGenerator(14)
    schema = "html string, truth string"
    model = train_content_model(
        spark.createDataFrame(
            [page(generator, SIMPLE_TEMPLATE) for _ in range(200)], schema
        ),
        "truth",
    )
    test_df = spark.createDataFrame(
        [
            page(generator, template)
            for template in (SEMANTIC_TEMPLATES + NON_SEMANTIC_TEMPLATES) * 10
        ],
        schema,
    )
    assert [
        text
        for text, truth in values(extract_main_text(test_df, model), "text", "truth")
        if text != truth
    ] == []


def test_labels_override_prior(spark):
    generator = TextGenerator(15)
    untitled_examples = [
        (html, text.partition("\n\n")[2])
        for html, text in (page(generator, SIMPLE_TEMPLATE) for _ in range(220))
    ]
    train_df, test_df = (
        spark.createDataFrame(rows, ["html", "truth"])
        for rows in (untitled_examples[20:], untitled_examples[:20])
    )
    extracted_df = extract_main_text(test_df, train_content_model(train_df, "truth"))
    assert extracted_df.where("text = truth").count() == 20


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    nodes = parse_page("".join(fragments))
    assert all(
        node.parent < index and nodes[node.parent].tag
        for index, node in enumerate(nodes)
        if index
    )
