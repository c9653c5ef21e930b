"""Reports built on scored or raw interviews from both forms, as provided by a ``Portfolio``."""
