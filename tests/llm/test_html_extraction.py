import html
import random
import re
from collections import Counter
from itertools import product

import pytest

from citydesk.llm.html_extraction import (
    BlockModel,
    build_training_examples,
    extract_main_text,
    fit_block_model,
    fit_logistic_regression,
    extract_page_text,
)
from citydesk.llm.html_features import Features
from citydesk.llm.min_cut import source_side
from citydesk.llm.queries import page_main_texts, read_table
from tests.llm.made_up_pages import labelled_page
from tests.llm.support import to_multiset, generate_text, with_conflicting_columns

# The pages, notices and reader comments below are synthetic test data.
A, B, C, OTHER = (generate_text(seed, 40) + "." for seed in range(4))
MENU = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(5)) + "</ul>"
)
STORY = f"<h1>Title</h1><p>{A}</p><p>Short</p><p>{B}</p>"

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{STORY}
        <footer>Share this</footer></article></main><aside><p>{OTHER}</p></aside>""",
    "header of the article": f"""<article><header><h1>Title</h1></header><div><p>{A}<p>Short
        <p>{B}</div></article><p>{OTHER}</p>""",
    "class names": f"""<div id="cookieNotice">{OTHER}</div><div class="post">{STORY}</div>
        <div class="right-sidebar"><p>{OTHER}</p></div><div role="contentinfo">{C}</div>""",
    "long comments": f"""<div>{STORY}<section id="comments">
        {f"<article><p>{OTHER}</p></article>" * 20}</section></div>""",
    "no hints": f"""<div class="x1">{MENU}</div><div class="x2">{STORY}</div>
        <div class="x3"><div><b>ann</b><p>{OTHER}</p></div></div><div>All rights reserved.</div>""",
    "table layout": f"<table><tr><td>{MENU}<td>{STORY}<tr><td>Contact us</table>",
    "form around all": f"""<body class="has-sidebar"><form><div class="content-sidebar-wrap">
        <div>{STORY}</div><div class="sidebar">{C}</div></div></form>""",
    "furniture inside": f"""<article><h1>Title</h1><p>{A}</p><div class="ad">{OTHER}</div>
        <p>Short</p><form><label>Your mail</label><button>Go</button></form><p hidden>{C}</p>
        <script>a = "</p><p>no"</script><style>p {{}}</style><!-- <p>no --><p>{B}</p></article>""",
    "unmarked comments": f"""<header><h1>Site</h1></header><div>{STORY}</div>
        <div>{f"<div><p>{OTHER}</p></div>" * 6}</div>""",
    "comments under a heading": f"<div>{STORY}<h3>2 Comments</h3><p>{OTHER}</p><p>{C}</p></div>",
    "wrapped paragraphs": f"""<div class="post-header"><h1>Title</h1></div>
        <div><div><p>{A}</p></div><div><p>Short</p></div><div><p>{B}</p></div></div><p>{C}</p>""",
    "split by an advert": f"""<div class="k"><h1>Title</h1><p>{A}</p></div><div class="z">{C}</div>
        <div class="k"><p>Short</p><p>{B}</p></div>""",
    "teasers as articles": f"<div>{STORY}</div><div><article><h2>More</h2>{C}</article></div>",
    "line breaks only": f"<div>{MENU}</div><div><h1>Title</h1>{A}<br><br>Short<br><br>{B}</div>{C}",
    "nothing closed": f"""<title>T</title><nav>{MENU}</nav><article><h1>Title</h1>
        <p><b>{A}<br><p>Short<p>{B}""",
    **{
        f"section {name}": f"""<article><h1>Title</h1><p>{A}</p>
            <section id="{name}"><h2>Short</h2><p>{B}</p></section></article>"""
        for name in ("social-history", "binary-search", "side-effects")
    },
    "state in a class": f"""<h1>Title</h1><article class="post comments-open"><p>{A}<p>Short<p>{B}
        </article><div class="right-sidebar">{C}</div>""",
    "hidden and never closed": f"<h1>Title</h1><p>{A}<p hidden>{C}<p>Short<p>{B}",
    "advert in a paragraph": STORY.replace(
        A, f'{A[:9]}<span class="ad">Buy <b>it</span>{A[9:]}'
    ),
    **{
        f"subheading for a headline in {tag}": f"""<header><h1>Site</h1></header>
            <{tag}>{STORY.replace("h1", "h2")}<aside>{C}</aside>"""
        for tag in ("form", 'div class="layout-sidebar-right"')
    },
}
ZERO_WEIGHT_MODEL = BlockModel(Features(*[0.0] * len(Features._fields)))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == f"Title\n\n{A}\n\nShort\n\n{B}"


def test_decodes_entities_and_normalizes_whitespace():
    page = "<p> A &amp;amp; b&#233;\n\t<i>c</i>d<br>e &lt;p&gt; </p><p>f<br> <br>g</p>"
    assert extract_page_text(page) == "A &amp; bé cd e <p>\n\nf\n\ng"


def test_min_cut_keeps_link_between_paragraphs_but_drops_link_list():
    page = f'<article><p>{A}</p><p><a href="/x">the report</a></p><p>{B}</p>{MENU}</article>'
    assert extract_page_text(page) == f"{A}\n\nthe report\n\n{B}"
    assert (
        extract_page_text(page, BlockModel(parting_neighbours=0, parting_siblings=0))
        == f"{A}\n\n{B}"
    )


def test_min_cut_keeps_block_with_misleading_class_name():
    paywalled_text = "Only for subscribers, the story goes on."
    page = f'<article><p>{A}</p><p class="paywall">{paywalled_text}</p><p>{B}</p></article>'
    assert extract_page_text(page) == f"{A}\n\n{paywalled_text}\n\n{B}"
    assert (
        extract_page_text(page, BlockModel(parting_neighbours=0, parting_siblings=0))
        == f"{A}\n\n{B}"
    )
    paywalled_article = (
        f'<article><h1>Title</h1><p class="paywall">{A}<p class="paywall">{B}</article>'
    )
    assert (
        extract_page_text(f"{paywalled_article}<footer>{C}</footer>")
        == f"Title\n\n{A}\n\n{B}"
    )


@pytest.mark.parametrize("later", [[], ["Outlook", C]])
def test_keeps_article_section_with_comment_like_heading(later):
    trailing_html = "".join(
        f"<{tag}>{text}</{tag}>" for tag, text in zip(("h2", "p"), later)
    )
    page = f"<article><h1>Title</h1><p>{A}</p><h2>Responses</h2><p>{B}</p>{trailing_html}</article>"
    assert extract_page_text(page) == "\n\n".join(["Title", A, "Responses", B, *later])


def test_default_weights_match_fitted_weights_and_extract_held_out_pages():
    examples = Counter(
        x
        for seed in range(2_000)
        for x in build_training_examples(*labelled_page(seed))
    )
    assert BlockModel().weights == pytest.approx(
        fit_logistic_regression(examples, ZERO_WEIGHT_MODEL).weights, abs=0.06
    )
    held_out = list(map(labelled_page, range(2_000, 2_500)))
    assert sum(extract_page_text(page) == text for page, text in held_out) >= 0.9 * len(
        held_out
    )


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_minimizes_cost_then_content_block_count(seed):
    rng = random.Random(seed)
    terminals = [rng.randint(-5, 5) for _ in range(8)]
    edges = [(*rng.sample(range(8), 2), rng.randint(0, 4)) for _ in range(12)]

    def cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(terminals, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(source_side(terminals, edges)) == min(
        product([False, True], repeat=8), key=cost
    )


def test_handles_edge_case_deeply_nested_and_long_pages(spark):
    paragraphs = [f"Paragraph {i}." for i in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        ("no markup", "no markup"),
        ("no markup", "no markup"),
        ("<![odd[ x ]]></div><p>a &#" + "9" * 5_000 + "; b", "a \ufffd b"),
        ("<p>cut off" + "<a " * 100_000, "cut off"),
        ("<p>cut off" + "<!--" * 100_000, "cut off"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    pages_df = spark.createDataFrame(
        [(None, page, 5) for page, _ in cases], "url string, html string, text int"
    )
    extracted_df = extract_main_text(with_conflicting_columns(pages_df))
    assert to_multiset(extracted_df, "html", "text") == Counter(cases)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_model_fitted_from_zero_weights_extracts_held_out_pages(spark):
    pages = [*map(labelled_page, range(2_000)), (None, None)]
    labelled_df = spark.createDataFrame(pages, "html string, text string")
    model = fit_block_model(labelled_df, prior=ZERO_WEIGHT_MODEL)
    expected = f"Title\n\n{A}\n\nShort\n\n{B}"
    for page in LAYOUTS.values():
        assert (
            extract_page_text(page, model)
            == expected
            != extract_page_text(page, ZERO_WEIGHT_MODEL)
        )
    assert fit_block_model(labelled_df.limit(0)) == BlockModel()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = Counter()
    for page_id, url, page in read_table(spark, sample_dir, "pages").collect():
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected[page_id, url, text, len(text)] += 1
    assert to_multiset(page_main_texts(spark, sample_dir)) == expected


@pytest.mark.parametrize("later", ["", "<!-- later -->", "<!-- never closed <p>no"])
@pytest.mark.parametrize(
    "comment", ["<!-- x --!>", "<!-->", "<!--->", "<!----!>", "<!--!> no\n-- > no -->"]
)
def test_html_comment_termination_matches_browsers(comment, later):
    assert extract_page_text(f"<p>{A}</p>{comment}<p>{B}</p>{later}") == f"{A}\n\n{B}"
