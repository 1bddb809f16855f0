"""Small pages in common layouts, written for training: blocks marked ``data-main`` are main text."""

_SHORT = "The ferry leaves at nine."
_LONG = (
    "When the river rose in spring, the town moved its market to the upper square, and most of the traders "
    "liked the place so well that they stayed there. The old square is a park now."
)
_MORE = (
    "Repairs took longer than planned because the stone had to come from a quarry two valleys away, and the "
    "road was closed until May. The council published the costs last week, and nobody was surprised."
)
_SAID = "I was there last year and it rained all day, but the soup was great! Thanks for writing this."

LABELLED_PAGES = [
    # A blog made of plain divs, with a side bar and readers' comments.
    f"""<body><div class="top-bar"><a href="/">Home</a> <a href="/about">About</a></div>
    <div class="cookie-notice">We use cookies to improve this site. <button>Accept</button></div>
    <div class="content"><div class="post"><h1 data-main>Market on the hill</h1><p data-main>{_LONG}</p>
    <p data-main>{_SHORT}</p><p data-main>{_MORE}</p></div>
    <div class="share-buttons"><a href="#">Share</a> <a href="#">Tweet</a></div>
    <div class="comments"><h3>2 comments</h3><div class="comment"><p>{_SAID}</p></div>
    <div class="comment"><p>{_LONG}</p><a href="#">Reply</a></div></div></div>
    <div class="sidebar"><h3>Related posts</h3><ul><li><a href="/1">Ten soups for winter</a></li></ul></div>
    <div class="bottom">Copyright 2020. All rights reserved.</div></body>""",
    # A news page whose article element also holds an advert, a form and comments.
    f"""<body><header><p>The Valley News</p><form><label>Search</label></form></header>
    <nav><a href="/">Start</a><a href="/sport">Sport</a></nav><main><article><h1 data-main>Bridge opens again</h1>
    <p class="byline" data-main>By our reporter</p><p data-main>{_MORE}</p><div class="ad">Buy two chairs, get one free.</div>
    <p data-main>{_LONG}</p><aside><p>Read more about bridges</p></aside><blockquote data-main>{_SHORT}</blockquote>
    <p data-main>{_LONG}</p><form class="newsletter"><p>Subscribe to our newsletter</p></form>
    <section id="comments"><p>{_SAID}</p><p>{_MORE}</p></section></article></main>
    <footer><p>Contact</p><p>Privacy policy</p></footer></body>""",
    # An old table layout.
    f"""<body><table><tr><td class="menu"><a href="a">News</a><br><a href="b">Links</a></td>
    <td><h2 data-main>How the park was made</h2><p data-main>{_LONG}</p><p data-main>{_MORE}</p><ul><li data-main>{_SHORT}</li>
    <li data-main>{_MORE}</li></ul></td><td class="banner"><p>Advertisement</p><p>{_SHORT}</p></td></tr></table>
    <p class="footer">Last changed in May</p></body>""",
    # A page with notices before and after the text.
    f"""<body><div id="header"><h2>Town archive</h2></div><div role="navigation"><ul><li><a href="x">Maps</a></li></ul></div>
    <div role="alert" class="notice"><p>This site will be closed for maintenance on Monday.</p></div>
    <div id="main"><p data-main>{_SHORT}</p><p data-main>{_MORE}</p><pre data-main>{_SHORT}</pre><p data-main>{_LONG}</p></div>
    <div class="popup"><p>Sign up now and never miss a story again.</p></div>
    <div class="disqus thread"><p>{_SAID}</p><p>{_SAID}</p></div>
    <div id="footer"><p>Terms of use</p></div></body>""",
]
