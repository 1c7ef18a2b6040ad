"""Knowledge base vocabulary IRIs and default ranking parameters."""

LINKS_TO = "http://kb.example/prop/linksTo"
REDIRECTS_TO = "http://kb.example/prop/redirectsTo"
TYPE = "http://kb.example/prop/type"
TITLE = "http://kb.example/prop/title"
SUMMARY = "http://kb.example/prop/summary"
SIZE = "http://kb.example/prop/size"
MODIFIED = "http://kb.example/prop/modified"
INTEGER = "http://types.example/integer"
DATE = "http://types.example/date"
PAGE_BASE = "http://kb.example/page/"

ITERATIONS = 10
TOLERANCE = 0.01
TOP_PAGES = 100
