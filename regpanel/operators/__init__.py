"""DataFrame-to-DataFrame operators over the registration panel."""
