"""Writers: the lake, topic folders, search-index exports, crawl files, models."""
