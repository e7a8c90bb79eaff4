"""Jobs that keep stored tables current as staged lines and uploads arrive."""
