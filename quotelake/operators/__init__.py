"""DataFrame -> DataFrame transforms. They do no I/O, except small bounded look-ups noted in place."""
