"""Tests for main-text extraction from HTML. All sites are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.extraction import extract_main_text, infer_wrappers
from quotemill.llm.extraction.markup import make_tokenizer
from quotemill.llm.extraction.wrappers import Pattern, infer_wrapper, match
from tests.comparison import assert_same_rows
from tests.llm.corpora import random_text, table

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
LEGAL_NOTICE = random_text("the same long notice", 150)
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"

# Per site: a page template (headline, paragraphs, advert and reader comments) and a template for one comment.
SITE_TEMPLATES = {
    "semantic": (
        f"<header><h1>Site</h1>{MENU}</header>"
        "<main><article><header><h1>{title}</h1><p>By {advert}</header>{body}"
        "<aside>{advert}</aside><section id=comments>{comments}</section></article></main><footer>Bye</footer>",
        "<article><p>{}</p></article>",
    ),
    "classes": (
        f"<div class='page has-sidebar'><div class=cookie-bar>{LEGAL_NOTICE}</div><div class=story><h1>{{title}}</h1>{{body}}"
        "<div class=ad-slot>{advert}</div></div><div class=userComments>{comments}</div></div>",
        "<p>{}</p>",
    ),
    "opaque": (
        f"<div class=q>{MENU}</div><div class=w><p>{LEGAL_NOTICE}</p></div><div class=e>{{advert}}</div>"
        "<div class=r><h1>{title}</h1><div class=t>{body}</div></div>"
        "<div class=y>{comments}</div><div class=u>Bye</div>",
        "<div class=i><div class=o>A reader</div><p>{}</p></div>",
    ),
    "nameless": (
        f"<div>{MENU}</div><div><h1>{{title}}</h1>{{body}}</div>"
        "<div><h3>Replies</h3>{comments}</div><div>{advert}</div>",
        "<div><b>A reader</b><p>{}</p></div>",
    ),
    "table": (
        f"<form><table><tr><td>Site<tr><td>{MENU}<td><h1>{{title}}</h1>{{body}}"
        f"<td>{{advert}}<tr><td>{LEGAL_NOTICE}</table></form>",
        "",
    ),
    "inserts": (
        "<div class=a><h2>{title}</h2>{body}<p class=b>Please subscribe</p><p class=c><a href=/d>{advert}</a></p></div>"
        "<div class=e>{comments}{comments}</div>",
        "<div><p>{}</p></div>",
    ),
    "inside": (
        "<article><h1>{title}</h1><div class=b>{body}</div><div class=z>{comments}</div></article>",
        "<div class=k><div class=u>A reader</div><p>{}</p></div>",
    ),
    "teasers": (
        "<div class=m><h1>{title}</h1>{body}</div><div class=z>{comments}</div>",
        "<article><h3><a href=/x>Another story</a></h3><p>{}</p></article>",
    ),
    "flat": (f"<div>{MENU}</div><h1>{{title}}</h1>{{body}}<div>{{advert}}</div>", ""),
}


def make_page(site, page_number):
    (page_template, comment_template), seed = (
        SITE_TEMPLATES[site],
        f"{site}{page_number}",
    )
    blocks = [
        random_text(f"{seed}-{i}", 30 if i else 5) for i in range(2 + page_number % 4)
    ]
    comments = "".join(
        comment_template.format(random_text(f"{seed}c{i}", 40))
        for i in range(page_number % 5)
    )
    body = "".join(f"<p>{text}</p>" for text in blocks[1:])
    return page_template.format(
        title=blocks[0], body=body, advert=random_text(seed, 8), comments=comments
    ), "\n".join(blocks)


def pattern_of(html):
    return Pattern.of_stream(make_tokenizer()(html)[0])


@pytest.mark.parametrize(
    ("pages", "wrapper"),
    [
        (["<h1>a</h1><p>b", "<h1>c</h1><p>d"], "<h1>#</h1><p>#</p>"),
        (
            ["<h1>a</h1><p>b", "<h1>c</h1><h2>x</h2><p>d"],
            "<h1>#</h1>(<h2>#</h2>)?<p>#</p>",
        ),
        (["<h1>a</h1><p>b<p>c", "<h1>d</h1><p>e<p>f<p>g"], "<h1>#</h1>(<p>#</p>)+"),
        (
            ["<dl><dt>a<dd>b</dl>", "<dl><dt>c<dd>d<dt>e<dd>f</dl>"],
            "<dl>(<dt>#</dt><dd>#</dd>)+</dl>",
        ),
    ],
)
def test_infers_slots_optionals_and_repeats_from_mismatches(pages, wrapper):
    assert (
        str(infer_wrapper(map(pattern_of, pages)))
        == str(infer_wrapper(map(pattern_of, pages[::-1])))
        == wrapper
    )


TAG_SOUP = st.lists(
    st.sampled_from(
        [
            "<div>",
            "<div class=a>",
            "</div>",
            "<p>",
            "<h2>",
            "<ul>",
            "<li>",
            "</ul>",
            "text",
            "<",
        ]
    )
)


@settings(deadline=None)
@given(st.lists(TAG_SOUP.map("".join), min_size=1, max_size=4))
def test_inferred_wrapper_round_trips_and_matches_arbitrary_markup(pages):
    patterns = list(map(pattern_of, pages))
    wrapper = infer_wrapper(patterns)
    assert Pattern.from_json(wrapper.to_json()) == wrapper
    assert all(
        len(match(wrapper, pattern)[1]) == pattern.n_slots for pattern in patterns
    )
    assert None not in match(infer_wrapper(patterns[:1]), patterns[0])[1]


def test_extracts_articles_from_all_sites_and_held_out_pages(spark):
    page_counts = {"large": 12, "small": 3}
    cases = [
        (f"http://{size}.{site}.example/{n}", *make_page(site, n))
        for site in SITE_TEMPLATES
        for size in page_counts
        for n in range(page_counts[size])
    ]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    wrappers = infer_wrappers(
        table(spark, [row for row in rows if not row[1].endswith("/11")], PAGE_SCHEMA)
    )
    text_by_url = dict(
        extract_main_text(table(spark, rows, PAGE_SCHEMA), wrappers)
        .select("url", "text")
        .collect()
    )
    assert [url for url, _, article in cases if text_by_url[url] != article] == []


def test_removes_boilerplate_regardless_of_layout_count_or_size(spark):
    def make_class_name(*seed):
        return "x" + random_text(str(seed), 3).replace(" ", "")

    def make_case(host, layout, page_number, n_boxes, n_lines, article_class):
        blocks = [
            random_text(f"{host}{layout}-{page_number}-{i}", 30) for i in range(3)
        ]
        lines = "".join(
            f"<div class={make_class_name(i)}><h4>Line</h4><p>{i}<pre>End</pre></div>"
            for i in range(n_lines)
        )
        boxes = "".join(
            f"<div class={make_class_name(layout, i)}>{lines}</div>"
            for i in range(n_boxes)
        )
        body = "".join(f"<p>{text}</p>" for text in [*blocks, "Please subscribe"])
        html = f"{boxes}<div class={make_class_name(layout, 'legal')}><p>{LEGAL_NOTICE}</div><div class={article_class}>{body}</div>"
        return f"http://{host}.example/{layout}/{page_number}", html, "\n".join(blocks)

    cases = [
        make_case("many", layout, n, 4, 10, make_class_name(layout, "story"))
        for layout in range(40)
        for n in range(6)
    ]
    cases += [
        make_case("full", layout, n, 4, 30, make_class_name(layout, "story"))
        for layout in range(5)
        for n in range(6)
    ]
    cases += [make_case("large", 0, n, 40, 30, "story") for n in range(6)]
    cases += [
        make_case("renamed", 0, n, 1, 1, make_class_name(n, "own")) for n in range(40)
    ]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    wrappers = infer_wrappers(
        table(spark, [row for row in rows if not row[1].endswith("/5")], PAGE_SCHEMA)
    )
    extracted_df = extract_main_text(table(spark, rows, PAGE_SCHEMA), wrappers).select(
        "url", "text"
    )
    assert_same_rows(extracted_df, [(url, article) for url, _, article in cases])


def test_matches_all_slots_on_page_with_many_class_names():
    class_names = [
        a + b + c for a in "jkqvwxz" for b in "bcfghjklmnpqr" for c in "bcfghjklmnpqr"
    ]
    pattern = pattern_of(
        "".join(f"<div class={name}>text</div>" for name in class_names)
    )
    assert match(infer_wrapper([pattern]), pattern)[1] == list(range(len(class_names)))


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav><footer>and a footer</footer>": "",
        "no markup, 1 < 2": "no markup, 1 < 2",
        "<title>T</title><script>'</p>'</script><p title='a>b'>x": "x",
        "<p>x &amp;&#x41;\n <b>y</b>z<br>w<!-- <p>no -->": "x &A yz w",
        "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table>": "a\nb\nc\nd\ne",
        "<article><p>a<p hidden>no</p><button>no</button>": "a",
        "<body class=promo-week><p>a <span class=ad><span>no</span> no</span>b": "a b",
        "<div>" * 5_000 + "deep<nav>menu": "deep",
        "<p>&#" + "9" * 5_000 + ";": "\ufffd",
        "<article>"
        + "<p>long</p><h2>page</h2>" * 5_000: "\n".join(["long\npage"] * 5_000),
    }
    rows = [
        (page_id, f"http://host{page_id}.example" if page_id > 3 else None, html)
        for page_id, html in enumerate(cases)
    ]
    html, article = make_page("nameless", 1)
    duplicate_rows = [(None, "http://copies.example/", html)] * 6
    extracted_df = extract_main_text(
        table(spark, rows + duplicate_rows, PAGE_SCHEMA)
    ).select("page_id", "text")
    assert_same_rows(extracted_df, [*enumerate(cases.values()), *[(None, article)] * 6])
