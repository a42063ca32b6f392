"""DataFrame -> DataFrame transformations over locality, people and change tables."""
