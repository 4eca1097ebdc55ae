"""Made-up pages that teach the block classifier; ``data-main`` marks what holds main text."""

NEWS = """<html><body><header><a href="/">The Daily Bee</a> <a href="/in">Sign in</a></header>
<nav><ul><li><a href="/a">World</a></li><li><a href="/b">Local news</a></li><li><a href="/c">Sport</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site work. By staying here you agree to our use of them.</div>
<article data-main><h1>Town opens its new bridge</h1><p>The bridge over the river opened on Monday after two years of
work, and several hundred people walked across it in the first hour.</p><p>It was time.</p><p>Cars may use it from next
week, said the mayor, who thanked the builders for their care.</p></article>
<aside><h3>Most read</h3><ul><li><a href="/1">Ten ways to keep bees</a></li><li><a href="/2">Rain on Sunday</a></li></ul>
</aside><section class="comments"><h3>3 comments</h3><p>What a fine bridge, I walked over it with my whole family and we
stayed until the evening came.</p><p>Too dear!</p></section><footer>Copyright The Daily Bee. All rights reserved.</footer>"""

BLOG = """<html><body><div id="menu"><a href="/">Home</a> <a href="/about">About me</a></div>
<div class="ad">Buy three jars of honey today and get the fourth one free, only in our shop while stocks last.</div>
<div class="post"><h2 data-main>How I repair old chairs</h2><div data-main>Start by taking the chair apart and marking every piece with
chalk, so that each one finds its way back to its old place later on.</div><div data-main>Then clean the joints with warm
water and a brush, and leave them to dry for a day before you glue them together again.</div><div data-main>Let the glue
set overnight under a light weight, wipe off what has run out, and the chair will serve for many more years.</div></div>
<div class="related"><a href="/x">How I repair old tables</a> <a href="/y">Paint for wood</a></div>
<form><label>Your name</label><input name="n"><button>Send</button></form><div>Page made with care</div></body></html>"""

GUIDE = """<html><body><div><a href="/">Start</a> | <a href="/maps">Maps</a> | <a href="/help">Help</a></div>
<main data-main><h1>Walking in the hills</h1><p>Take good shoes.</p><p>Paths are marked with yellow signs at every
crossing, and most walks take between two and four hours.</p><p>See the <a href="/list">list of huts</a> for places to
sleep.</p><ul><li>Water</li><li>A map</li><li>Warm clothes</li></ul></main>
<div class="newsletter">Sign up for our letter and hear about new walks before anyone else does, once a month.</div>
<div><a href="/terms">Terms</a> <a href="/privacy">Privacy</a></div></body></html>"""

PLAIN = """<html><body><div><a href="/1">One</a></div><div><a href="/2">Two</a></div><div><a href="/3">Three</a></div>
<p data-main class="text">This page has no article element at all, only paragraphs that follow each other and tell of a
long journey by train through the north.</p><p data-main class="text">On the second day the train stopped at a small
station where someone sold tea and bread, and everyone got out to stretch their legs for a while.</p><p data-main
class="text">By the evening the sea came into view, grey and calm, and the journey was over sooner than we had hoped it
would be.</p><div><a href="/next">Next page</a></div><div>Contact us</div></body></html>"""

LONG = """<body><nav><ul><li><a href="/all">Everything that the council has published since the year it was founded, sorted by
subject, by street and by the name of the person who asked for it first, with all maps and letters</a></li><li><a
href="/b">News</a></li></ul></nav><div class="consent">This site and its many partners keep small files on your device to
remember what you read, to measure how often each page is opened and to show you goods that you may like to buy; you can
change your mind at any time in the settings.</div><article data-main><h1>New benches</h1><p>There are eleven new benches
in the park, made of oak from the town's own forest, and each one bears the name of a tree that stands close to it.</p>
<p>Sit down.</p></article><div class="comments"><p>I have sat on every single one of them by now, and I must say that the one
by the pond is the best, although my neighbour, who is ninety, likes the one below the lime tree more because it is never in
the sun and the bus stops right beside it.</p><p>Same here.</p></div><aside><p>Our evening letter tells you in five minutes
what happened in town today, who said what in the council and where you can go tomorrow with or without children.</p></aside>
<footer><p>Published by the town council, which is not answerable for pages of others that this page links to, nor for harm
that comes from using what is written here; all pictures belong to those who took them.</p></footer>"""

#: Nothing here but links and neighbours tells the text from what stands around it.
BARE = """<body><div><a href="/1">Bread, rolls and cakes from our own oven</a>, <a href="/2">cheese and butter from the farms of
the valley</a>, <a href="/3">honey and jam made by people we know well</a>, <a href="/4">wine</a></div><div>We deliver to every
house in the valley and the two villages behind the pass, on working days before noon, and take back empty glasses.</div>
<div><a href="/5">Open the list of all the things that you have put into your basket so far</a></div>
<div data-main>Sourdough needs time more than anything else, so begin on the evening before and let the cold do most of the work
for you.</div><div data-main>Do not hurry.</div><div data-main>In the morning the dough should have grown to twice its size; fold
it once, lay it into a basket and wait for another hour.</div><div data-main>Wait.</div><div data-main>When the dough springs back slowly
under your finger, it is ready, and the oven has to be as hot as it can get by then.</div><div data-main>Bake.</div><div data-main>Bake the loaf for
forty minutes with a bowl of water below it, then leave it on a grid until it is cold, however good it smells.</div>
<div><a href="/6">How to bake rye bread with seeds, in nine pictures and a short film</a></div><div>Telephone and post</div>
<div><a href="/7">How to keep bread fresh for a week without a freezer or a bag</a></div><div>Our shop has been run by the same
family since the railway came, and all four of us are glad to answer what you want to know about flour.</div>
<div><a href="/8">Where we are and when we are open in the summer and in the winter</a></div></body>"""

#: Short articles that stand alone, are all link, or end their page.
SHORT = [
    "<h1 data-main>On rain</h1><p data-main>It rained for nine days, and on the tenth the children went out to look for the frogs that they had heard.</p>"
    "<p data-main>They found none, but came home with wet feet and a plan for the next day, which nobody else was told about.</p>",
    "<p data-main>The old clock on the tower is right twice a day, as people say, and for once everyone in town is glad about it.</p>",
    "<div><a href='/'>Home</a></div><p data-main>Two boats set out before dawn, and only one of them knew the way between the rocks to the "
    "open sea.</p><p data-main>The other one followed its lamp, as it had done every year, and so both came home with full nets.</p><div>Print</div>",
    "<div>Menu</div><div>Close</div><p data-main>Whoever walks up to the mill in spring hears the stream long before the wheel comes into sight "
    "behind the willows.</p><p data-main>It turns for visitors only, on Sundays, and grinds a bag of flour that is then given away.</p><div>Top</div>",
    "<article data-main><p>Closed today.</p></article>",
    "<nav><a href='/'>Home</a></nav><article data-main><h1>Lost cat</h1></article>",
    "<main data-main><p><a href='/form'>Fill in the form to take part</a></p></main>",
    "<article data-main><p><a href='/a'>First part</a></p><p><a href='/b'>Second part</a></p></article><footer>2020</footer>",
    "<main data-main>The shop has moved to the other side of the street, next to the old mill.</main>",
    "<article data-main><p>Yes.</p><p>No.</p><p>Perhaps, said the third one, but ask again later.</p></article>",
]

LABELLED_PAGES = [NEWS, BLOG, GUIDE, PLAIN, LONG, BARE, *SHORT]
