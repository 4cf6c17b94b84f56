"""Transform free-text purchase lines into vocabulary terms, catalogs and purchase facts."""
