"""Attribution models that allocate purchase credit across channels and campaigns."""
