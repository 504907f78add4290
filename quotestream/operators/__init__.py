"""DataFrame-to-DataFrame operators. Each works on batch and, where it is
stateless, on streaming input too; I/O stays at the edges."""
