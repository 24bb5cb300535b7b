"""Complete jobs over a data folder; each takes the session and the folder."""
