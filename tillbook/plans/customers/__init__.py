"""Customer profile, loyalty and retention reports."""
