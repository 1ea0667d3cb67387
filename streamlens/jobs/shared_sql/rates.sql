-- The rates of the output topic.
-- uses: topic_rates
SELECT * EXCLUDE (topic) FROM topic_rates WHERE topic = 'benchmark-output'
