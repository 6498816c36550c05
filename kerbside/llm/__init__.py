"""Text jobs for training corpora: filtering, near-duplicate removal, decontamination, packing and archives."""
