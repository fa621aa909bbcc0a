"""Jobs that train on traffic before a cutoff time and score traffic after it."""
