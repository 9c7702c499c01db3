"""Synthetic web pages in varied layouts, each labelled with its ground-truth main text."""

import random

from tests.llm.support import generate_text

BOILERPLATE_NAMES = (
    "ad advert promo cookie-notice newsletter-signup sidebar share related".split()
)
PARTIAL_BOILERPLATE_NAMES = (
    "right-sidebar site-footer top-banner promo-box widget-area".split()
)
MISLEADING_NAMES = (
    "legal-background search-methods rail-network menu-planning foot-care".split()
)
NEUTRAL_NAMES = "box wrap col-2 text inner".split()


def labelled_page(seed):
    rng, main_content = random.Random(seed), []

    def words(min_count, max_count):
        return generate_text(rng.random(), rng.randint(min_count, max_count))

    def sentence():
        return words(3, 70) + rng.choice(".....?: ").strip()

    def repeat(generate, min_count, max_count):
        return "".join(generate() for _ in range(rng.randint(min_count, max_count)))

    def element(class_names, inner_html, tag="div"):
        return f'<{tag} class="{rng.choice(class_names)}">{inner_html}</{tag}>'

    def record_content(text):
        main_content.append(text)
        return text

    def links():
        return (
            "<ul>"
            + repeat(lambda: f'<li><a href="/">{words(1, 6)}</a>', 2, 5)
            + "</ul>"
        )

    def filler():
        return rng.choice([sentence, links, lambda: f"<p>{sentence()}</p>"])()

    def article_boilerplate():
        return rng.choice(
            [
                lambda: element(BOILERPLATE_NAMES, filler()),
                lambda: element(BOILERPLATE_NAMES, sentence()),
                lambda: element(
                    NEUTRAL_NAMES, filler(), rng.choice(["aside", "form", "footer"])
                ),
                lambda: element(BOILERPLATE_NAMES, words(1, 6), "p"),
                links,
            ]
        )()

    def page_boilerplate():
        return rng.choice(
            [
                lambda: element(
                    BOILERPLATE_NAMES + PARTIAL_BOILERPLATE_NAMES, filler()
                ),
                lambda: element(
                    NEUTRAL_NAMES, filler(), rng.choice(["nav", "header", "footer"])
                ),
                lambda: element(NEUTRAL_NAMES, words(2, 8)),
                links,
            ]
        )()

    def paragraph():
        is_link = rng.random() < 0.03
        return (
            f'<p><a href="/">{record_content(words(1, 6))}</a>'
            if is_link
            else f"<p>{record_content(sentence())}"
        )

    def section():
        inner_html = f"<h2>{record_content(words(1, 4))}</h2>{repeat(paragraph, 1, 3)}"
        return element(MISLEADING_NAMES + NEUTRAL_NAMES, inner_html, "section")

    def body_block():
        return rng.choice(
            [
                *[paragraph, section, article_boilerplate] * 2,
                lambda: element(
                    ["paywall", "notice"], record_content(f"{words(25, 70)}."), "p"
                ),
                lambda: f"<p>{record_content(sentence())} {element(BOILERPLATE_NAMES, words(2, 6), 'span')}</p>",
                lambda: f"<ul>{repeat(lambda: f'<li>{record_content(words(1, 6))}', 2, 3)}</ul>",
            ]
        )()

    def comments():
        comments_html = repeat(lambda: f"<div><p>{sentence()}</p></div>", 1, 4)
        return rng.choice(
            [
                "",
                element(["comments"], comments_html),
                f"<h3>7 comments</h3>{comments_html}",
            ]
        )

    headline = f"<h1>{record_content(words(2, 8))}</h1>"
    body = f"<p>{record_content(words(30, 70) + '.')}</p>{repeat(body_block, 1, 8)}{paragraph()}{comments()}"
    outer_headline, inner_headline = rng.choice([(headline, ""), ("", headline)])
    article = element(
        NEUTRAL_NAMES + ["post"], inner_headline + body, rng.choice(["article", "div"])
    )
    page = (
        repeat(page_boilerplate, 1, 3)
        + outer_headline
        + article
        + repeat(page_boilerplate, 1, 4)
    )
    return f"<html><body>{page}</body></html>", "\n\n".join(main_content)
