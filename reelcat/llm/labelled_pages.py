"""Pages made up to train the extraction of main text.

Elements with the attribute ``main`` hold main text, as do those inside them
unless an element with the attribute ``aside`` comes between.
"""

LABELLED_PAGES = [
    """<html><head><title>Rain</title></head><body><nav><ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul></nav>
    <div class="ad">Buy two umbrellas and pay for one.</div>
    <article main><h1>Rain over the hills</h1><p><b>It has rained for three days in the hills.<p>The rivers are full.</p><p>Short.</p></b></article>
    <footer>&copy; 2020 example.com &middot; All rights reserved. Made with care.</footer></body></html>""",
    """<body><header><a href=/>The Daily Page</a><p>News for all</p></header><main main><h2>A new bridge</h2>
    <p>The town has built a new bridge across the river, and it opened on Monday.</p><ul><li>It is 90 m long.</li><li>It took two years.</li></ul>
    <aside aside class="related"><h3>Read next</h3><a href=/1>The old bridge</a></aside><blockquote>We are proud of it.</blockquote></main>
    <section class="comments"><h3>3 comments</h3><div class="comment"><p>Great bridge! I went there on Monday with my children.</p></div>
    <div class="comment"><p>Too expensive, if you ask me.</p></div></section><footer><p>Contact and imprint</p></footer></body>""",
    """<body><div id="menu"><a href=/a>Start</a> <a href=/b>Recipes</a></div><div class="cookie-notice">We use cookies to improve this site. <button>OK</button></div>
    <div id="content" main><h1>Bread</h1><p>Mix flour, water and salt. Let the dough rest.</p><p>Bake it.</p><table><tr><td>Flour</td><td>500 g</td></tr></table></div>
    <div class="sidebar"><h4>About me</h4><p>I bake bread and write about it every week.</p></div>
    <form action=/s><label>Subscribe to the newsletter</label><input><button>Send</button></form></body>""",
    """<body><div class="top-bar">Free delivery this week!</div><div class="post"><div class="post-body" main><h1>Walking in winter</h1><p>Take warm shoes.</p>
    <p>Leave early, because the days are short, and tell someone where you go.</p><pre>map, lamp, tea</pre></div>
    <div class="share">Share this on <a href=/x>one</a> or <a href=/y>two</a></div></div><div id="footer">Terms. Privacy.</div></body>""",
    """<body><p class="notice">This page has moved. Please update your bookmarks.</p><div role="navigation"><a href=/1>One</a><a href=/2>Two</a></div>
    <section main class="story"><h1>The owl</h1><p>Owls hunt at night. Their feathers make no sound.</p><div class="advert" aside>Binoculars on sale now.</div>
    <p>They sleep by day.</p><p>Yes.</p></section><div class="promo banner">Join today and save.</div></body>""",
    """<body><div class="breadcrumb"><a href=/>Home</a> &gt; <a href=/m>Music</a></div><article class="entry" main><header><h1>Learning the flute</h1></header>
    <p>Start with long notes.</p><figure><img src=f.png><figcaption>A flute</figcaption></figure><p>Then play scales, slowly at first.</p>
    <form aside><p>Get lessons by mail</p><input></form><p>Play every day.</p></article><aside><p>Our shop has flutes for beginners, and we ship them anywhere.</p></aside>
    <div id="comments"><p>I started last year and I love it.</p><p>Which flute should I buy?</p></div></body>""",
    """<body><p main>A page may be nothing but text. Then all of it is what the reader came for.</p><p main>It goes on like this.</p><p main>And it ends.</p></body>""",
    """<body><nav><a href=/>Home</a></nav><h1 main>Opening hours</h1><p main>The pool is open from nine to five, except on Sundays.</p><p main>Bring a towel.</p>
    <footer>Pool of the town, 12 Water Street.</footer></body>""",
    """<body><div class="header">My garden<div class="login">Log in or register</div></div><div class="article-text" main>Plant beans in May.<br>Water them well.
    <div>They climb up to three metres.</div></div><div class="widget">Tag cloud: beans peas soil</div><div class="ads">Seeds! Seeds! Seeds!</div></body>""",
    """<body><div class="popup modal">Sign up for our weekly letter and never miss a story.</div><div class="page"><div class="menu">Home Archive</div>
    <div class="text" main><p>The lake freezes in December. People skate on it until March.</p><p>Fish live below the ice.</p></div>
    <div class="sponsored">Skates from our partner, now cheaper.</div><div class="social">Follow us</div><div class="copyright">&copy; The lake</div></div></body>""",
]
