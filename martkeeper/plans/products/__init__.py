"""A product catalog built from crawled pages."""
