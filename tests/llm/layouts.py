"""Synthetic HTML pages for tests, in varied layouts with and without semantic markup."""

from tests.llm.corpora import prose, words

# Maps each page role to its semantic HTML tag and an equivalent descriptive class name.
_ROLES = {
    "header": ("header", "site-header"),
    "menu": ("nav", "mainMenu"),
    "notice": ("dialog", "cookie-bar"),
    "main": ("main", "page"),
    "article": ("article", "post"),
    "advert": ("aside", "ad-slot"),
    "sidebar": ("aside", "sidebar"),
    "comments": ("section", "comments"),
    "comment": ("article", "comment"),
    "footer": ("footer", "site-footer"),
}
MARKUP_STYLES = "semantic", "named", "meaningless", "bare"
BODY_STYLES = "paragraphs", "wrapped", "split", "divs", "breaks"


def generate_page(rng, markup_style, body_style):
    """Return a page's HTML and main text. Comments and sidebar may be longer than the article."""
    random_classes = {role: f"x{rng.randrange(999)}" for role in _ROLES}

    def render(role, content):
        tag, css_class = _ROLES[role]
        css_class = {"named": css_class, "meaningless": random_classes[role]}.get(
            markup_style
        )
        tag = tag if markup_style == "semantic" else "div"
        return f"<{tag}{f' class={css_class}' if css_class else ''}>{content}</{tag}>"

    def maybe_include(content):
        return rng.choice(["", content])

    def render_links():
        return (
            "<ul>"
            + "".join(f"<li><a href=x>{word}</a>" for word in words(rng, 5))
            + "</ul>"
        )

    title = " ".join(words(rng, 6))
    texts = [
        prose(rng, rng.choice([9, 30, 90])) for _ in range(rng.choice([1, 2, 4, 8]))
    ]
    paragraphs = [f"<p>{text}</p>" for text in texts]
    advert = maybe_include(render("advert", f"{prose(rng, 9)} <a href=x>Buy now</a>"))
    if body_style == "divs":
        paragraphs = [f"<div class=line>{text}</div>" for text in texts]
    first = paragraphs[0]
    rest = "".join(paragraphs[1:])
    body = {
        "wrapped": f"<div>{first}{advert}{rest}</div>",
        "split": f"<div class=part>{first}</div>{advert}<div class=part>{rest}</div>",
        "breaks": "<br>\n<br>".join(texts),
    }.get(body_style, first + advert + rest)

    replies = (
        f"<b>{name}</b><p>{prose(rng, 30)}</p>" for name in words(rng, rng.randrange(7))
    )
    comments = render(
        "comments", "<h3>Replies</h3>" + "".join(render("comment", r) for r in replies)
    )
    columns = [
        render(
            "main",
            render("article", f"<h1>{title}</h1>{body}") + maybe_include(comments),
        ),
        maybe_include(
            render("sidebar", f"<h3>About</h3><p>{prose(rng, 30)}</p>{render_links()}")
        ),
    ]
    rng.shuffle(columns)
    page_parts = [
        f"<html><head><title>{title} | A site</title></head><body>",
        maybe_include(
            render("notice", f"<p>{prose(rng, 20)}</p><button>Fine</button>")
        ),
        render(
            "header", maybe_include("<h1>A site</h1>") + render("menu", render_links())
        ),
        *columns,
        maybe_include(f"<form><p>{prose(rng, 9)}</p><input></form>"),
        render("footer", f"<p>{prose(rng, 20)}</p>"),
    ]
    return "".join(page_parts), "\n\n".join([title, *texts])
