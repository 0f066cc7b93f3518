"""Labelled pages to learn from: invented text in the layouts that web pages commonly have.

Only the markup matters, since no feature of a block depends on its words.
"""

from __future__ import annotations

import random

#: What surrounds an article; ``{}`` is its content.
ARTICLES = """<article>{}</article>
<article>{}</article>
<main>{}</main>
<main><article class="post">{}</article></main>
<div class="article-body" itemprop="articleBody">{}</div>
<div id="content"><div class="entry-content">{}</div></div>
<section class="story">{}</section>
<div class="post-text">{}</div>
<div role="main">{}</div>
<table><tr><td class="content">{}</td></tr></table>
<div id="main-content" class="page text">{}</div>
<div>{}</div>
{}""".split("\n")

#: Blocks of an article; ``{}`` is text.
PARAGRAPHS = """<p>{}</p>
<p>{}</p>
<p>{}</p>
<p>{}</p>
<p><b>{}<br>
<p>{} <a href="/x">{}</a> {}</p>
<h2>{}</h2>
<h3>{}</h3>
<ul><li>{}</li><li>{}</li></ul>
<blockquote>{}</blockquote>
<blockquote><p>{}</p></blockquote>
<pre>{}</pre>
<div>{}</div>
<table><tr><th>{}</th><td>{}</td></tr></table>
<figure><img src="a.png"><figcaption>{}</figcaption></figure>""".split("\n")
TITLES = "<h1>{}</h1>|<header><h1>{}</h1></header>|<h1 class=\"title\">{}</h1>|<h2>{}</h2>|".split("|")

_MENU = "<ul><li><a href=\"/a\">{}</a></li><li><a href=\"/b\">{}</a></li><li><a href=\"/c\">{}</a></li></ul>"
#: What stands before an article, around it or after it.
ABOVE = f"""<nav>{_MENU}</nav>
<nav>{_MENU}</nav>
<div class="menu">{_MENU}</div>
<ul id="navbar" class="navigation"><li><a href="/a">{{}}</a><li><a href="/b">{{}}</a></ul>
<header><div class="logo">{{}}</div><p>{{}}</p></header>
<header class="site-header"><h1><a href="/">{{}}</a></h1><p>{{}}</p></header>
<div id="header" class="top bar">{{}}</div>
<div class="breadcrumb breadcrumbs"><a href="/">{{}}</a> &gt; <a href="/b">{{}}</a></div>
<div class="cookie-consent notice" role="dialog"><p>{{}}</p></div>
<div id="cookie-banner" class="banner">{{}}</div>
<div class="alert notice" role="alert">{{}}</div>
<div class="ad">{{}}</div>
<div class="ads advert" id="ad-top">{{}}</div>
<form class="search" action="/s"><label>{{}}</label><input name="q"></form>""".split("\n")
INSIDE = f"""<div class="ad">{{}}</div>
<div class="advertisement"><p>{{}}</p></div>
<div class="sponsored promo"><p>{{}}</p><p>{{}}</p></div>
<aside class="related"><h3>{{}}</h3>{_MENU}</aside>
<aside><p>{{}}</p></aside>
<div class="share social"><a href="/t">{{}}</a> <a href="/f">{{}}</a></div>
<form class="newsletter subscribe signup"><p>{{}}</p><input name="mail"></form>
<form><p>{{}}</p><label>{{}}</label><input></form>""".split("\n")
BELOW = f"""<footer>&copy; {{}} &middot; {{}}</footer>
<footer><p>{{}}</p>{_MENU}</footer>
<div id="footer" class="footer copyright">&copy; {{}}</div>
<aside class="sidebar"><h3>{{}}</h3><p>{{}}</p>{_MENU}</aside>
<aside id="sidebar"><div class="widget"><p>{{}}</p></div></aside>
<div class="sidebar column"><h2>{{}}</h2><p>{{}}</p><p>{{}}</p></div>
<section id="comments" class="comments"><h3>{{}}</h3><div class="comment"><p>{{}}</p><p>{{}}</p></div><div class="comment"><p>{{}}</p></div></section>
<div id="comments"><h2>{{}}</h2><ol class="comment-list"><li class="comment"><p>{{}}</p></li><li class="comment"><div>{{}}</div></li></ol></div>
<section class="comments"><article class="comment"><p>{{}}</p></article><article class="comment reply"><p>{{}}</p></article></section>
<div class="discussion responses" id="disqus"><p>{{}}</p><p>{{}}</p></div>
<div class="related-posts recommended"><h3>{{}}</h3>{_MENU}</div>
<div class="popup modal overlay" role="dialog"><p>{{}}</p></div>""".split("\n")


def labelled_pages(count: int = 400, seed: int = 7) -> list[tuple[str, set[str]]]:
    """Pages and the texts of the blocks that belong to their article."""
    rng, number = random.Random(seed), 0

    def fill(layout: str, own: bool, kept: set[str]) -> str:
        nonlocal number
        texts = []
        for _ in range(layout.count("{}")):
            number += 1
            size = rng.choice([1, 2, 3, 5, 8, 13, 30, 60, 120] if own else [1, 1, 2, 3, 5, 8, 13, 30])
            texts.append(" ".join([f"W{number}", *("word" for _ in range(size - 1))]) + (rng.choice(["", ".", ".", "!"]) if size > 3 else ""))
        if own:
            # A link runs within its paragraph.
            kept.update([" ".join(texts)] if "<a " in layout else texts)
        return layout.format(*texts)

    def some(layouts: list[str], most: int) -> list[str]:
        return [fill(rng.choice(layouts), False, set()) for _ in range(rng.randint(0, most))]

    out = []
    for _ in range(count):
        kept: set[str] = set()
        body = [fill(rng.choice(TITLES), True, kept)]
        for _ in range(rng.randint(1, 14)):
            body.append(fill(rng.choice(PARAGRAPHS), True, kept))
            if rng.random() < 0.06:
                body.append(fill(rng.choice(INSIDE), False, kept))
        if rng.random() < 0.15:
            body.append(fill(rng.choice(BELOW[6:10]), False, kept))
        page = [*some(ABOVE, 4), rng.choice(ARTICLES).format("".join(body)), *some(BELOW, 4)]
        out.append((f"<html><head><title>x</title></head><body>{''.join(page)}</body></html>", kept))
    return out
