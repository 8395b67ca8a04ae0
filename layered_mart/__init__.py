"""A layered sales warehouse on Spark that loads feeds through source, clean, normalised core and star-schema mart."""
