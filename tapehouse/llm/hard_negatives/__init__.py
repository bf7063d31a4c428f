"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor but scores almost as high as a positive.
"""
