import html
import math
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from peerlake.llm import queries
from peerlake.llm.extraction import _build_shards, extract_main_text
from peerlake.llm.html_blocks import parse_blocks
from peerlake.llm.suffix_array import find_ngrams, sort_suffixes, compute_token_support
from tests.llm.support import generate_text, read_sample_rows, with_conflicting_columns
from tests.support.tables import assert_rows, make_df

# Synthetic page template with no markup hints to identify its boilerplate.
PLAIN_PAGE = (
    "<div>Home</div><div>News</div><div>About us</div><div>Write to the editors</div>{}"
    "<div>All rights reserved by the publisher since 1999, page {}</div>"
)


def make_pages_df(spark, rows):
    return make_df(spark, rows, "page_id bigint, url string, html string")


def extract_texts(spark, rows, **options):
    return extract_main_text(make_pages_df(spark, rows), **options).select(
        "page_id", "text"
    )


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_sort_suffixes_matches_naive_sort(tokens, depth):
    suffixes, _ = sort_suffixes(np.array(tokens, np.int32), depth)
    assert suffixes.tolist() == sorted(
        range(len(tokens)), key=lambda pos: tokens[pos : pos + depth]
    )


@given(st.lists(st.text("ab", max_size=15), min_size=1, max_size=5), st.integers(1, 6))
def test_token_support_counts_texts_sharing_an_ngram(texts, ngram_size):
    def reference_support(text, pos):
        windows = [
            text[start : start + ngram_size]
            for start in range(max(pos - ngram_size + 1, 0), pos + 1)
        ]
        full_ngrams = [window for window in windows if len(window) == ngram_size]
        return max(
            (sum(ngram in other for other in texts) for ngram in full_ngrams), default=1
        )

    tokens = np.array([ord(c) for c in "".join(texts)], np.int32)
    ngrams = find_ngrams(tokens, np.array([len(text) for text in texts]), ngram_size)
    result = compute_token_support(ngrams.at, ngrams.texts, ngram_size)
    assert result.tolist() == [
        reference_support(text, pos) for text in texts for pos in range(len(text))
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p>&lt;f&gt; &amp;amp; &#233;",
            ["a bc d e", "<f> &amp; é"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        (
            "<nav><ul><li>m<li>n</ul></nav>a<aside>s</aside><form>f</form><footer>g",
            ["a"],
        ),
        ('<div class="top-ad"><div>x</div>y</div><div class="readers">a</div>', ["a"]),
        ('<p class="cookieNotice">x<p>a<ul><li hidden>y<li>b</ul>', ["a", "b"]),
        ('<section id="comments"><article>x</article></section><p>a</div></p>', ["a"]),
        (
            "<header>x</header><article><header><h1>a</h1></header>b</article>",
            ["a", "b"],
        ),
        ('<form><div class="has-sidebar"><article>a</article>x</div></form>', ["a"]),
        ("a < b <![bogus[ x ]]> c <a href='", ["a < b c"]),
    ],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


@pytest.mark.parametrize("shard_bytes", [1 << 20, 8000])
def test_detects_boilerplate_without_markup_hints(
    spark, without_broadcasts, shard_bytes
):
    bodies = [[generate_text(n, 30), generate_text(-n, 3)] for n in range(1, 81)]
    bodies[5].append(bodies[6][0])
    rows = [
        (
            n,
            f"https://Site.example:8080/{n}",
            PLAIN_PAGE.format("<p>" + "<p>".join(body), n),
        )
        for n, body in enumerate(bodies)
    ]
    expected = [(n, "\n\n".join(body)) for n, body in enumerate(bodies)]
    assert_rows(extract_texts(spark, rows, shard_bytes=shard_bytes), expected)


def test_boilerplate_detection_ignores_duplicate_pages_and_other_hosts(spark):
    shared_text = generate_text(1, 20)
    rows = [(n, "http://copies.example/", f"<p>{shared_text}<p>own") for n in range(9)]
    rows += [
        (n, f"http://host{n}.example/", f"<p>{shared_text}<p>own") for n in range(9, 18)
    ]
    assert_rows(
        extract_texts(spark, rows), [(n, f"{shared_text}\n\nown") for n in range(18)]
    )


def test_removes_article_blocks_only_when_on_nearly_every_page(spark):
    boilerplate = "Enjoyed this story? Then tell all your friends"
    quote = generate_text(99, 20)
    bodies = [[generate_text(n, 30), *[quote] * (n % 2)] for n in range(12)]
    rows = [
        (
            n,
            "http://a.example/",
            f"x{n}<article><p>{'<p>'.join([*body, boilerplate])}</article>",
        )
        for n, body in enumerate(bodies)
    ]
    assert_rows(
        extract_texts(spark, rows),
        [(n, "\n\n".join(body)) for n, body in enumerate(bodies)],
    )


def test_pages_with_same_id_and_url_are_distributed_across_shards(spark):
    texts = [f"{generate_text(n // 2, 30)} page{n}" for n in range(80)]
    pages = make_pages_df(
        spark,
        [(None, "http://a.example/", f"{t}<p>{generate_text(-99, 7)}") for t in texts],
    )
    result = extract_main_text(pages, shard_bytes=2000)
    assert_rows(
        result.select("text", "n_template_words"), [(text, 7) for text in texts]
    )
    assert (
        max(len(shard.urls) for shard in _build_shards(pages, 2000).collect())
        < len(texts) / 4
    )


@pytest.mark.parametrize("page", ["<article><p>{}<p>{}</article>", "<p>{}<p>{}"])
def test_oversized_page_does_not_prevent_boilerplate_detection(spark, page):
    boilerplate = "Enjoyed this story? Then tell all your friends"
    bodies = [generate_text(n, 30) for n in range(41)]
    html_pages = [page.format(body, boilerplate) for body in bodies]
    html_pages[0] += f"<script>{'x' * 400_000}</script>"
    rows = [
        (n, "http://a.example/", page_html) for n, page_html in enumerate(html_pages)
    ]
    assert_rows(extract_texts(spark, rows, shard_bytes=20_000), list(enumerate(bodies)))


def test_result_is_independent_of_shard_size(spark, without_broadcasts):
    def make_page(n):
        passages = [
            generate_text(-interval, 9)
            for interval in (1, 2, 3, 4, 11)
            if n % interval == 0
        ]
        return "<p>" + "<p>".join([generate_text(100 + n, n % 13), *passages])

    rows = [(n, f"http://host{n % 2}.example/", make_page(n // 2)) for n in range(80)]
    rows += [(n, "http://host0.example/", make_page(11)) for n in range(80, 120)]
    rows += [(n, "http://copies.example/", make_page(n % 2)) for n in range(120, 160)]
    rows += [(n, "http://empty.example/", None) for n in range(160, 220)]
    pages = make_pages_df(spark, rows)
    assert_rows(
        extract_main_text(pages, shard_bytes=300), extract_main_text(pages).collect()
    )


def test_class_and_id_hints_do_not_drop_main_content(spark):
    main_text = generate_text(1, 40)
    extra_text = generate_text(2, 20)
    expected_by_page = {
        f'<div class="wrapper sidebar-right"><article>{main_text}</article></div>': [
            main_text
        ],
        f'<div class="site sticky-header"><article>{main_text}</article></div>': [
            main_text
        ],
        f'<article class="post comments-open">{main_text}</article>': [main_text],
        f'<div class="wrapper sidebar-right"><p>{main_text}<div class="sidebar">x</div></div>': [
            main_text
        ],
        f'<div id="menu-left"><article>{main_text}</article><div id="related"><article>x': [
            main_text
        ],
        f'<article><h2 id="social-effects">{extra_text}</h2><section id="related-work">{main_text}': [
            extra_text,
            main_text,
        ],
        f'<div class="content">{extra_text}</div><div><p>{main_text}</div>': [
            extra_text,
            main_text,
        ],
        f'<div class="content">{extra_text}</div><article>{main_text}</article>': [
            main_text
        ],
        f'<div>{extra_text}</div><div class="content">{main_text}</div>': [main_text],
        f'<article>{extra_text}</article><div class="comment-list"><article>{main_text}': [
            extra_text
        ],
    }
    rows = [
        (n, f"http://host{n}.example/", page) for n, page in enumerate(expected_by_page)
    ]
    assert_rows(
        extract_texts(spark, rows),
        enumerate(map("\n\n".join, expected_by_page.values())),
    )


def test_removes_repeated_hinted_blocks_and_inline_boilerplate(spark):
    ad_text = generate_text(-50, 12)
    promo_html = f'<div class="weekly-promo">{generate_text(-51, 8)}</div>'
    halves = [(generate_text(n, 20), generate_text(n + 20, 20)) for n in range(20)]
    rows = [
        (
            n,
            "http://a.example/",
            f"<article><p>{first} {ad_text} {second}</p>{promo_html * (n % 2)}",
        )
        for n, (first, second) in enumerate(halves)
    ]
    rows.append((20, "http://a.example/", f"<article>{ad_text}"))
    assert_rows(extract_texts(spark, rows), enumerate([*map(" ".join, halves), ""]))


@pytest.mark.parametrize("shard_bytes", [200, 3000, 1 << 20])
def test_sharded_host_matches_brute_force_ngram_counting(spark, shard_bytes):
    rng = random.Random(3)
    passages = [generate_text(-n, 2 + n % 9) for n in range(1, 30)]

    def make_page():
        sampled = [
            text for n, text in enumerate(passages) if rng.random() < 0.2 + n / 120
        ]
        return (
            "".join(text + rng.choice([" ", "<p>", " x y z "]) for text in sampled)
            + "end"
        )

    def get_tokens_and_ngrams(page):
        tokens = page.replace("<p>", " | ").split() + ["|"]
        return tokens, list(zip(tokens, tokens[1:], tokens[2:]))

    def remove_boilerplate(page):
        tokens, ngrams = get_tokens_and_ngrams(page)
        frequent_starts = [
            pos
            for pos, ngram in enumerate(ngrams)
            if page_counts[ngram] >= math.ceil(0.3 * 60)
        ]
        flagged_tokens = [
            (t, any(0 <= pos - start < 3 for start in frequent_starts))
            for pos, t in enumerate(tokens)
        ]
        for is_separator, block in groupby(
            flagged_tokens, lambda token: token[0] == "|"
        ):
            block = list(block)
            if not is_separator and sum(covered for _, covered in block) < 0.6 * len(
                block
            ):
                spans = [
                    list(span) for _, span in groupby(block, lambda token: token[1])
                ]
                yield " ".join(
                    t
                    for span in spans
                    for t, covered in span
                    if not covered or len(span) < 6
                )

    html_pages = [make_page() for _ in range(60)]
    page_counts = Counter(
        ngram for page in html_pages for ngram in set(get_tokens_and_ngrams(page)[1])
    )
    rows = [
        (n, "http://a.example/", page)
        for n, page in enumerate(html_pages + html_pages[:1] * 30)
    ]
    expected = [(n, "\n\n".join(remove_boilerplate(page))) for n, _, page in rows]
    assert_rows(
        extract_texts(spark, rows, run_tokens=3, shard_bytes=shard_bytes), expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no host", "a"),
        (3, "//h", "b"),
        (3, "//h", "b"),
    ]
    rows += [(4, "http://h/", "<div>" * 5000 + long_text)]
    result = extract_main_text(with_conflicting_columns(make_pages_df(spark, rows)))
    texts = ["", "", "a", "b", "b", long_text]
    assert_rows(
        result.select("page_id", "url", "text"),
        [(*r[:2], t) for r, t in zip(rows, texts)],
    )
    assert extract_texts(spark, []).collect() == []


def test_page_texts_query_extracts_sample_articles(spark, corpus):
    def extract_article(page):
        parts = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = read_sample_rows(corpus, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    result = queries.page_texts(spark, corpus)
    assert_rows(result.select("page_id", "url", "text", "n_chars"), expected)
