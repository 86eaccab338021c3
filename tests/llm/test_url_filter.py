"""Test static rules on hand-picked URLs, and learned templates against a reference tree and on held-out URLs."""

import math
import random
from collections import Counter, defaultdict

from dwellmark.llm.jobs import URL_RULES, url_verdicts
from dwellmark.llm.url_filter import TemplateTree, UrlRule, evaluate_urls
from dwellmark.sources.tables import create_small_table
from tests.llm.samples import documents, prose, sort_rows, with_conflicting_columns
from tests.support import assert_rows_equal

PAGE_COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}
LABELLED_COLUMNS = {"url": "string", "junk": "boolean"}


def create_urls_table(spark, rows):
    return create_small_table(spark, [row[:1] for row in rows], {"url": "string"})


def encode_as_letters(number):
    return "".join("ghijklmnop"[int(digit)] for digit in str(number))


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://a.example.org/es/1",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://a.example.org/es/1",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "HTTP://Example.ORG/en/123?x=/y",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org#/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://É.com/de/a://b.org/\n", "É.com", "/de/a://b.org/\n", "com/de/", "block"),
        ("://com/de", "com", "/de", None, "allow"),
        (
            "http://a.com/fr/" + "/x" * 50_000,
            "a.com",
            "/fr/" + "/x" * 50_000,
            "com/fr/",
            "allow",
        ),
        ("example.com/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    empty_tree = TemplateTree.learn(
        create_small_table(spark, [], LABELLED_COLUMNS), "junk"
    )
    result = evaluate_urls(
        with_conflicting_columns(create_urls_table(spark, expected)),
        empty_tree,
        URL_RULES,
    )
    assert sort_rows(
        result.select("url", "host", "path", "rule", "verdict").collect()
    ) == sort_rows(expected)
    assert evaluate_urls(create_urls_table(spark, []), empty_tree).collect() == []


def test_templates_generalise_merge_and_block_junk_urls(spark, either_plan):
    labelled = [
        ("http://tiny.test/page", True),
        ("http://shop.test/tag/unlabelled", None),
        (None, False),
    ]
    for n in range(40):
        labelled += [
            (f"http://shop.test/{section}/{encode_as_letters(n)}", n != 0)
            for section in ("search", "tag")
        ]
        labelled += [
            (f"http://shop.test/{encode_as_letters(n)}/{n}/print", True),
            (f"http://wiki.test/tag/{n}", n % 8 == 0),
        ]
        labelled += [
            (f"http://shop.test/{encode_as_letters(n)}/{n + k}/view", False)
            for k in range(3)
        ]
    tree = TemplateTree.learn(
        create_small_table(spark, labelled, LABELLED_COLUMNS), "junk"
    )
    expected = [
        ("http://shop.test/tag/new", "/{search..tag}/*", "block"),
        ("http://shop.test/search/new/", "/{search..tag}/*", "block"),
        ("http://shop.test/search/allowed", "/{search..tag}/*", "allow"),
        ("http://shop.test/new/77777/print", "/*/*/print", "block"),
        ("http://shop.test/new/77777/view", "/*/*/view", "allow"),
        ("http://shop.test/new/7/print/more", "/*/*/print/*", "allow"),
        ("http://shop.test", "/", "allow"),
        ("http://wiki.test/tag/99", "/*/*", "allow"),
        ("http://tiny.test/page", "/*", "allow"),
        ("http://unknown.test/tag/new", "/*/*", "allow"),
    ]
    result = evaluate_urls(
        create_urls_table(spark, expected),
        tree,
        [UrlRule("allow", "test", "/search/allowed")],
    )
    assert_rows_equal(result.select("url", "template", "verdict"), expected)
    labels = [is_junk for _, is_junk in labelled if is_junk is not None]
    expected_purity = (1 + 2 * sum(labels) / len(labels)) / (1 + 2)
    assert_rows_equal(
        tree.templates.frame.where("host = 'tiny.test'").select("purity"),
        [(expected_purity,)],
    )


def reference_templates(pages, template=""):
    """Recursively yield ``(url, template, is_junk)`` for each ``(url, remaining segments, is_junk)`` page of one host."""
    yield from (
        (url, template or "/", is_junk)
        for url, segments, is_junk in pages
        if not segments
    )
    subpages = [page for page in pages if page[1]]
    counts = Counter(page[1][0] for page in subpages)
    junk_counts = Counter(page[1][0] for page in subpages if page[2])
    rate_bins = defaultdict(list)
    children = defaultdict(list)
    for segment, count in sorted(counts.items()):
        base_rate = junk_counts.total() / len(subpages)
        std_error = math.sqrt(
            base_rate * (1 - base_rate) * (1 / count - 1 / len(subpages))
        )
        if (
            count >= 5
            and std_error
            and abs(junk_counts[segment] / count - base_rate) >= 3 * std_error
        ):
            rate_bins[min(4 * junk_counts[segment] // count, 3)].append(segment)
    patterns = {
        s: s if len(group) == 1 else f"{{{group[0]}..{group[-1]}}}"
        for group in rate_bins.values()
        for s in group
    }
    for url, (first, *rest), is_junk in subpages:
        children[patterns.get(first, "*")].append((url, rest, is_junk))
    for pattern, child_pages in children.items():
        yield from reference_templates(child_pages, f"{template}/{pattern}")


def test_templates_and_verdicts_match_reference_at_any_depth(spark):
    rng, hosts = random.Random(1), defaultdict(list)
    for _ in range(1500):
        path = rng.choices(["x", "y", "z", "w"], k=rng.randint(0, 4))
        hosts["mixed"].append(
            (
                path,
                rng.random() < (0.9 if "x" in path[1:3] or path[:1] == ["w"] else 0.1),
            )
        )
    for depth in (5, 9, 300):
        hosts[f"deep{depth}"] = [
            (["a"] * (depth - 1) + [last, "p"], last == "spam")
            for last in ("spam", "news")
        ] * 30
    pages = {
        h: [(f"http://{h}/{'/'.join(path)}", path, is_junk) for path, is_junk in paths]
        for h, paths in hosts.items()
    }
    rows = [
        (url, (host, template), is_junk)
        for host in pages
        for url, template, is_junk in reference_templates(pages[host])
    ]
    counts = Counter(row[1] for row in rows)
    junk_counts = Counter(row[1] for row in rows if row[2])
    blocked = {
        node
        for node in counts
        if (junk_counts[node] + 2 * junk_counts.total() / len(rows))
        / (counts[node] + 2)
        >= 0.7
    }

    df = create_small_table(spark, [row[::2] for row in rows], LABELLED_COLUMNS)
    result = evaluate_urls(df, TemplateTree.learn(df, "junk")).select(
        "url", "template", "verdict"
    )
    assert_rows_equal(
        result,
        [
            (url, node[1], "block" if node in blocked else "allow")
            for url, node, _ in rows
        ],
    )
    assert all(
        (node in blocked) == is_junk for url, node, is_junk in rows if "deep" in url
    )


def write_site(spark, data_dir, pages):
    """Write the pages and synthetic labelled documents. Every fourth document is uppercase and labelled low quality."""
    texts = [(n, prose(n) if n % 4 else prose(n).upper(), "a") for n in range(80)]
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    spark.range(80).selectExpr(
        "id AS doc_id", "int(id % 4 > 0) AS quality"
    ).write.parquet(f"{data_dir}/labels.parquet")
    create_small_table(spark, pages, PAGE_COLUMNS).write.parquet(
        f"{data_dir}/pages.parquet"
    )
    return str(data_dir)


def test_job_learns_from_labelled_documents_to_block_unfetched_urls(spark, tmp_path):
    bodies = {
        n: f"<p>{prose(n + 100) if n % 2 else prose(n + 100).upper()}</p>"
        for n in range(60)
    }
    bodies |= dict.fromkeys(range(60, 80)) | {
        80: "",
        81: f"<script>X</script>{prose(1, 30_000)}",
        82: "<" * 100_000,
    }
    pages = [
        (n, f"http://site.test/{'news' if n % 2 else 'ads'}/{n}", html)
        for n, html in bodies.items()
    ]
    verdicts = url_verdicts(
        spark, write_site(spark, tmp_path, [*pages, (83, None, "<p>")])
    )
    assert_rows_equal(
        verdicts.select("page_id", "verdict"),
        [(n, "allow" if n % 2 else "block") for n in range(84)],
    )


def test_empty_input_returns_no_verdicts(spark, tmp_path):
    assert url_verdicts(spark, write_site(spark, tmp_path, [])).collect() == []
