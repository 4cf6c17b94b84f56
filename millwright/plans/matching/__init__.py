"""Record linkage without a shared key: spelling variants, similar descriptions and linked orders."""
