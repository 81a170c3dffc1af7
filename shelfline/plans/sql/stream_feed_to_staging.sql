-- Once every file has landed, streamed staging equals batch staging.
SELECT * FROM stage_listing_feed
