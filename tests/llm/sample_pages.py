"""Hand-written synthetic HTML pages with layouts that are not in any model's training data."""

TITLE = "Harbour bridge reopens after repairs"
FIRST_PARAGRAPH = (
    "The old harbour bridge opened to traffic again on Monday, after eleven months of repairs that"
    " cost the town far more than the council had planned."
)
SECOND_PARAGRAPH = (
    "Engineers replaced both of the lifting arms and most of the deck. They say that the structure"
    " should now last for another sixty years, if it is painted regularly."
)
THIRD_PARAGRAPH = "Buses will return to their usual route next week."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY}"
ARTICLE_TEXT = "\n".join([TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH])

LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in "Home News Sport Weather".split()
)
MENU = f"<ul>{LINKS}</ul>"
COOKIE_NOTICE = (
    "We use cookies to improve this site. By going on, you agree to our use of them."
)
ADVERT = "Try the new garden centre on Mill Road, open every day of the week."
COPYRIGHT_NOTICE = "Copyright 2020 The Example Courier. All rights reserved."
ABOUT = "The Courier has reported on the town and its harbour since 1887. Its own staff own it."
COMMENT_TEXT = (
    "I have crossed that bridge every day for thirty years and I cannot see any difference at all,"
    " except that my taxes have gone up again. Somebody should look into where the money went."
)
FORM = "<form><p>Get our newsletter every morning.</p><input name=mail><button>Send</button></form>"
COMMENTS_HTML = "".join(
    f"<div><b>Reader {n}</b><p>{COMMENT_TEXT} ({n})</p></div>" for n in range(5)
)

PAGES = {
    "semantic": (
        f"<header><h1>The Courier</h1><nav>{MENU}</nav></header><main><article>{ARTICLE_HTML}</article>"
        f"<section id=comments><h2>Comments</h2>{COMMENTS_HTML}</section></main>"
        f"<aside><p>{ABOUT}</p></aside><footer>{COPYRIGHT_NOTICE}</footer>"
    ),
    "named_boxes": (
        f"<div id=cookieNotice>{COOKIE_NOTICE}</div><div class=top-nav>{MENU}</div><div class='wrap"
        f" has-sidebar'><div class=post>{ARTICLE_HTML}</div><div class=sidebar><p>{ABOUT}</p>{MENU}</div>"
        f"</div><div class=comments>{COMMENTS_HTML}</div><div id=footer>{COPYRIGHT_NOTICE}</div>"
    ),
    "nameless_boxes": (
        f"<div>{MENU}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{MENU}</div></div>"
        f"<div><p>{COPYRIGHT_NOTICE}</p></div>"
    ),
    "nameless_comments": (
        f"<div class=a1>{MENU}</div><div class=b2>{ARTICLE_HTML}</div><div class=c3><h3>5 replies</h3>"
        f"{COMMENTS_HTML}</div><div class=d4>{COPYRIGHT_NOTICE}</div>"
    ),
    "clutter_inside_the_article": (
        f"<article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p><div class=advert>{ADVERT}</div>"
        f"<p>{SECOND_PARAGRAPH}</p><aside>{ABOUT}</aside>{FORM}<p>{THIRD_PARAGRAPH}</p><footer>{COPYRIGHT_NOTICE}</footer>"
        f"<div class=comments>{COMMENTS_HTML}</div></article>"
    ),
    "table": (
        f"<TABLE><TR><TD>{MENU}<TD>{ARTICLE_HTML}<TD><a href=/shop>{ADVERT}</a>"
        f"<TR><TD colspan=3>{COPYRIGHT_NOTICE}</TABLE>"
    ),
    "bare": f"<html><body>{ARTICLE_HTML}</body></html>",
    "no_container": f"<nav>{MENU}</nav>{ARTICLE_HTML}{FORM}<footer><p>{COPYRIGHT_NOTICE}</p></footer>",
    "one_big_form": (
        f"<form><input type=hidden><div class=menu>{MENU}</div><div id=content>{ARTICLE_HTML}</div>"
        f"<div class=footer>{COPYRIGHT_NOTICE}</div></form>"
    ),
    "line_breaks": (
        f"<div>{MENU}</div><div><h1>{TITLE}</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br>\n<br>{THIRD_PARAGRAPH}</div>"
    ),
    "main_only": (
        f"<div role=banner>The Courier</div><div class=notice><p>{COOKIE_NOTICE}</p></div>"
        f"<main>{ARTICLE_HTML}</main><div role=complementary><p>{ABOUT}</p></div>"
    ),
    "teasers_are_articles_too": (
        f"<div class=story>{ARTICLE_HTML}</div><div class=related><article><h2><a href=/x>Shop opens</a>"
        f"</h2><p>{ADVERT}</p></article><article><h2><a href=/y>Us</a></h2><p>{ABOUT}</p></article>"
    ),
    "split_article": (
        f"<nav>{MENU}</nav><article><h1>{TITLE}</h1><div><div><p>{FIRST_PARAGRAPH}</p></div></div>"
        f"<div class=ad>{ADVERT}</div><div><div><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></div></div></article>"
    ),
}
