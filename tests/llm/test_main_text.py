"""Test main text extraction on layouts the decision tree was not trained on. All pages are synthetic."""

import html
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from marquee.llm import queries
from marquee.llm.html_blocks import parse_page_blocks
from marquee.llm.main_text import (
    Split,
    build_block_table,
    extract_main_text,
    load_sample_blocks,
    train_block_tree,
)
from marquee.schemas import STRING, schema_of
from tests.llm.samples import (
    colliding_columns_preserved,
    records,
    with_colliding_columns,
    generate_words,
)
from tests.rows import table

PAGES_SCHEMA = schema_of(html=STRING, expected=STRING)


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(load_sample_blocks(spark))


def run_extraction(spark, tree, pages) -> list[dict]:
    pages_df = table(
        spark, PAGES_SCHEMA, ({"html": page, "expected": text} for page, text in pages)
    )
    return records(
        extract_main_text(
            with_colliding_columns(pages_df).withColumn("text", lit("old")), tree
        )
    )


def generate_page(rng: random.Random, naming: str) -> tuple[str, str]:
    """Return a random HTML page and its expected main text.

    ``naming`` selects what identifies the page sections: semantic ``tags``, CSS ``classes`` or ``nothing``.
    """

    def generate_text(min_words: int, max_words: int) -> str:
        return " ".join(generate_words(rng, rng.randint(min_words, max_words)))

    def render_section(tag: str, class_name: str, inner_html: str) -> str:
        opening_tag = {
            "tags": f'{tag} class="{class_name}"',
            "classes": f'div class="x {class_name}"',
            "nothing": "div",
        }[naming]
        return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"

    def generate_links() -> str:
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/{i}">{generate_text(1, 14)}</a>'
                for i in range(rng.randint(3, 8))
            )
            + "</ul>"
        )

    def sample_sections(*sections: str) -> str:
        return "".join(rng.sample(sections, rng.randint(0, len(sections))))

    blocks = [
        generate_text(2, 9),
        *(
            generate_text(*rng.choice([(1, 6), (10, 40), (30, 120)]))
            for _ in range(rng.randint(1, 9))
        ),
    ]
    paragraph_template = rng.choice(
        [
            "<p>{}</p>",
            "<p>{}",
            "<div>{}</div>",
            "<p><b>{}<br>",
            "<section><p>{}</p></section>",
        ]
    )
    article = render_section(
        "article",
        "post",
        f"<h1>{blocks[0]}</h1>" + "".join(map(paragraph_template.format, blocks[1:])),
    )
    comments = "".join(
        f"<div><b>{generate_text(1, 2)}</b><p>{generate_text(3, 60)}</p></div>"
        for _ in range(rng.randint(1, 5))
    )
    cookie_notice = render_section(
        "div", "cookie-bar", f"<p>{generate_text(10, 40)}</p>"
    )
    leading_boilerplate = sample_sections(
        render_section("header", "masthead", f"<h2>{generate_text(2, 8)}</h2>"),
        cookie_notice,
    )
    trailing_boilerplate = sample_sections(
        render_section(
            "aside",
            "sidebar",
            f"<h3>{generate_text(1, 9)}</h3><p>{generate_text(10, 50)}</p>{generate_links()}",
        ),
        render_section("section", "comments", comments),
        render_section("div", "ad", generate_text(4, 20)),
        f"<form><p>{generate_text(5, 15)}</p><input><button>{generate_text(1, 2)}</button></form>",
    )
    content = rng.choice(["{}", "<div>{}</div>"]).format(article + trailing_boilerplate)
    body = (
        leading_boilerplate
        + render_section("nav", "menu", generate_links())
        + content
        + render_section("footer", "site-footer", f"<p>{generate_text(4, 30)}</p>")
    )
    return (
        f"<html><head><title>{generate_text(2, 6)}</title></head><body>{body}</body></html>",
        " ".join(blocks),
    )


@pytest.mark.parametrize(
    ("naming", "least_exact"), [("tags", 1), ("classes", 1), ("nothing", 0.9)]
)
def test_exact_match_rate_on_held_out_layouts(spark, tree, naming, least_exact):
    rng = random.Random(naming)
    results = run_extraction(
        spark, tree, [generate_page(rng, naming) for _ in range(300)]
    )
    assert sum(row["text"] == row["expected"] for row in results) >= least_exact * 300


def test_extraction_handles_edge_case_pages(spark, tree):
    pages = [
        (None, ""),
        ("", ""),
        (
            "<html><script>var a = '<p>no</p>'</script><style>p {}</style><!-- <p>no</p> -->",
            "",
        ),
        ("plain words", "plain words"),
        ("<article><p>a &amp;lt; b &#x41;&eacute; <i>c</i>d\n\t e", "a &lt; b Aé cd e"),
        ("<article><p>e<br>f < g<p hidden>no<p>h", "e f < g h"),
        (
            "</div></p><![odd]><article><h1>Title</h1><p>Text<aside>no</aside>goes on</article><",
            "Title Text goes on",
        ),
        (
            '<div><p class="story-text">One<p class="story-text">and two</div><div>Buy now</div>',
            "One and two",
        ),
        (
            "<title>Rain - DN</title><div><h2>Rain -</h2>It fell.</div><div><p>A reader writes<p>So?",
            "Rain - It fell.",
        ),
        ("<article>" + "<div>" * 20_000 + "deep", "deep"),
        ("<article>" + "<p>two words</p>" * 30_000, " ".join(["two words"] * 30_000)),
    ]
    results = run_extraction(spark, tree, pages * 2)
    assert len(results) == 2 * len(pages) and colliding_columns_preserved(results)
    assert [row["text"] for row in results] == [row["expected"] for row in results]


def test_parser_computes_block_features():
    first, second = parse_page_blocks(
        '<nav><a href="/">abc</a> d</nav><article><h2>one two three</h2></article>'
    )
    assert first[:6] == ("abc d", 2, 0.75, 0, True, False)
    assert second[:6] == ("one two three", 3, 0, 2, False, True)


def test_tree_learns_from_custom_labels_and_adjacent_block_features(spark):
    page = '<p>no</p><p><a href="/">menu</a></p><p>yes</p><p>no</p><p>no</p>'
    blocks_df = build_block_table(table(spark, PAGES_SCHEMA, [{"html": page}] * 3))
    custom_tree = train_block_tree(
        blocks_df.withColumn("is_main", col("text") == "yes")
    )
    assert custom_tree == Split("previous_link_density", 0.5, False, True)
    assert run_extraction(spark, custom_tree, [(page, "")])[0]["text"] == "yes"
    with pytest.raises(ValueError, match="no labelled blocks"):
        train_block_tree(blocks_df.withColumn("is_main", lit(None).cast("boolean")))


def test_extracts_article_text_from_sample_pages(spark, larger_tables):
    pages_df = queries.read_table(spark, larger_tables, "pages").select(
        "page_id", "html"
    )
    for row in records(
        pages_df.join(
            queries.extract_page_texts(spark, larger_tables), "page_id", "left"
        )
    ):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row["text"], row["n_chars"]) == (expected, len(expected))
